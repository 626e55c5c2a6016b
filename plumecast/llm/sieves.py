"""A Bloom filter over 64-bit keys, built with Spark and queried in Arrow tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, shiftright

_BITS_PER_KEY = 64
_N_PROBES = 4


@dataclass(frozen=True)
class Sieve:
    """A size-bounded Bloom filter with no false negatives. At the size limit, more keys only add false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int) -> "Sieve":
        """Build a Bloom filter from the hashes in the single column of ``keys``. The DataFrame is scanned twice."""
        target_bits = max(min(_BITS_PER_KEY * keys.count(), 8 * max_bytes), 64)
        mask = (1 << target_bits.bit_length() - 1) - 1
        key = col(keys.columns[0])
        base, stride = (half.bitwiseAND(mask) for half in (key, shiftright(key, 32)))
        bit_indices = explode(
            array(
                [(base + probe * stride).bitwiseAND(mask) for probe in range(_N_PROBES)]
            )
        )
        grouped_by_word = keys.select(bit_indices.alias("cell")).groupBy(
            shiftright("cell", 6)
        )
        word_indices, words = (
            grouped_by_word.agg(expr("bit_or(shiftleft(1L, int(cell % 64)))"))
            .toArrow()
            .columns
        )
        bits = np.zeros((mask + 1) // 64, "<i8")
        bits[word_indices.to_numpy()] = words.to_numpy()
        return cls(bits.view(np.uint8))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        keys, indices = keys.view(np.int64), np.arange(len(keys))
        for probe in range(_N_PROBES):
            bit_indices = (keys + probe * (keys >> 32) if probe else keys) & 8 * len(
                self.bits
            ) - 1
            hits = np.flatnonzero(
                self.bits.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7)
                & 1
            )
            keys, indices = keys[hits], indices[hits]
        return indices
