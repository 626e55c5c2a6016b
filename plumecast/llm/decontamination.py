"""Detect benchmark items in documents using size-partitioned MinHash containment search (based on Zhu et al., 2016).

An item has leaked into a document if the document contains at least ``percent`` % of the item's shingles. MinHash
estimates Jaccard similarity rather than containment, and that is near zero for a short item in a long document. Items are
therefore partitioned by size in powers of two, and for each partition documents are split into windows of twice the
partition's minimum size. This bounds the size ratio: each MinHash value of a leaked item matches that of some window with
a probability of at least one third of the containment threshold, regardless of the document's length or the position of
the shingles. Candidate pairs with enough matches are then verified against the exact shingles of the full document.

Documents are sketched in a single scan regardless of the number of items. A size-bounded membership filter (``Sieve``)
built from the item hashes discards nearly all document hashes, and the remainder are joined with the item hashes. A
second scan fetches the text of the candidates.

Words are lowercased runs of letters and digits, so matching is insensitive to case, quoting and attached punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from plumecast.llm.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    releasing_tables,
    materialize,
    text_or_empty,
    exclude_by_ids,
)
from plumecast.llm.shingles import (
    Words,
    combine,
    compute_minhashes,
    counts_to_offsets,
    positions_in_runs,
    split_batches,
    sorted_unique_hashes,
)
from plumecast.llm.sieves import Sieve
from plumecast.models.blocks import chunk_slices
from plumecast.runtime import distribute_package

_SKETCH_SCHEMA = (
    "item long, width int, length long, keys array<long>, marks array<long>"
)
_LEAK_SCHEMA = "doc_id long, item_id long, n_shared long, n_item_shingles long"
_WINDOW_LENGTH_PER_SHINGLE = 2
_MIN_MINHASH_MATCHES = 3
_WINDOWS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class ContainmentSettings:
    """The shingle size and containment threshold that define a leak, and the false negative rate at that threshold."""

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "a shingle needs a word or more, and percent and probability must be within their ranges"
            )

    @cached_property
    def n_minhashes(self) -> int:
        """The minimum number of MinHash values that keeps the false negative rate within ``miss_probability``."""
        p_match, n_hashes = (
            self.percent / 100 / (1 + _WINDOW_LENGTH_PER_SHINGLE),
            _MIN_MINHASH_MATCHES,
        )
        counts_below_threshold = range(_MIN_MINHASH_MATCHES)
        while (
            sum(
                math.comb(n_hashes, k) * p_match**k * (1 - p_match) ** (n_hashes - k)
                for k in counts_below_threshold
            )
            > self.miss_probability
        ):
            n_hashes += 1
        return n_hashes


@releasing_tables
def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentSettings = ContainmentSettings(),
    sieve_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_shared`` and ``n_item_shingles`` for each item that has leaked into a document.

    Documents (``doc_id``, ``text``) and items (``item_id``, ``text``) are never truncated. An item shorter than a
    shingle is treated as a single shingle and matches wherever its words appear consecutively. Null texts and texts
    without words match nothing. Rows that share an id, including null, are reported once with their best match. Other
    columns are ignored, and empty input produces empty output. ``sieve_bytes`` limits the size of the broadcast filter
    and does not affect the result.
    """
    distribute_package(docs.sparkSession)
    keyed_docs = _add_join_key(docs, "doc_id", "doc")
    items = _add_join_key(items, "item_id", "item").distinct()
    sketches = materialize(
        items.mapInArrow(
            partial(_compute_item_sketches, containment=containment), _SKETCH_SCHEMA
        )
    )
    # There is one size partition per power of two, plus one per word count below the shingle size.
    partitions = sorted(
        map(tuple, sketches.select("width", "length").distinct().collect())
    )
    sieve = Sieve.of(sketches.select(explode(concat("keys", "marks"))), sieve_bytes)

    broadcast_sieve = docs.sparkSession.sparkContext.broadcast(sieve)
    compute_keys = partial(
        _compute_document_keys,
        sieve=broadcast_sieve,
        partitions=partitions,
        containment=containment,
    )
    candidates = (
        keyed_docs.select("doc", "text")
        .mapInArrow(compute_keys, "doc long, key long")
        .join(
            sketches.select("item", explode("keys").alias("key")).hint("merge"), "key"
        )
        .groupBy("doc", "item")
        .count()
        .where(col("count") >= _MIN_MINHASH_MATCHES)
    )
    candidate_texts = keyed_docs.join(broadcast_if_small(candidates), "doc").join(
        items.withColumnRenamed("text", "item_text"), "item"
    )
    verify_candidates = partial(_count_shared_shingles, width=containment.shingle_words)
    leaks = candidate_texts.mapInArrow(verify_candidates, _LEAK_SCHEMA).where(
        f"100 * n_shared >= {containment.percent} * n_item_shingles"
    )
    best_match = F.max(
        struct(col("n_shared") / col("n_item_shingles"), "n_shared", "n_item_shingles")
    ).alias("best")
    best_per_pair = leaks.groupBy("doc_id", "item_id").agg(best_match)
    return materialize(
        best_per_pair.select(
            "doc_id", "item_id", "best.n_shared", "best.n_item_shingles"
        )
    )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked item count and the maximum ``containment`` for each row of ``docs``."""
    leak_stats = leaks.groupBy(col("doc_id").alias("leaked_into")).agg(
        count("*").alias("n_items"),
        F.max(col("n_shared") / col("n_item_shingles")).alias("containment"),
    )
    joined = docs.select("doc_id").join(
        leak_stats, col("doc_id").eqNullSafe(col("leaked_into")), "left"
    )
    n_items = coalesce("n_items", lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the rows whose ``doc_id`` has a leak, preserving all columns."""
    return exclude_by_ids(
        docs, "doc_id", find_leaks(docs, items, containment).select("doc_id")
    )


def _add_join_key(rows: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Select the id and text, and add a hash of both as the join key. A collision only adds an extra candidate."""
    texts = rows.select(
        col(id_column).cast("long"),
        make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    return texts.withColumn(key_column, xxhash64(id_column, "text"))


def _salt_hashes_by_partition(
    hashes: np.ndarray, window_length: int | np.ndarray
) -> np.ndarray:
    """Salt hashes with the window length so that they match only within the same size partition."""
    return combine(hashes, np.asarray(window_length, np.uint64)).view(np.int64)


def _compute_item_sketches(
    batches: Iterator[pa.RecordBatch], containment: ContainmentSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each item's size partition, salted MinHash values (``keys``) and shingle hashes (``marks``)."""
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"], letters_and_digits=True)
        shingle_sets = sorted_unique_hashes(
            *words.shingle_hashes(containment.shingle_words)
        )
        nonempty_indices = np.flatnonzero(np.diff(words.offsets))
        hashes = np.concatenate(shingle_sets)
        set_sizes = np.fromiter(map(len, shingle_sets), np.int64)[nonempty_indices]
        window_lengths = _WINDOW_LENGTH_PER_SHINGLE << np.log2(set_sizes).astype(
            np.int64
        )
        keys = _salt_hashes_by_partition(
            compute_minhashes(
                hashes, counts_to_offsets(set_sizes)[:-1], containment.n_minhashes
            ),
            window_lengths,
        )
        yield pa.record_batch(
            {
                "item": batch["item"].take(nonempty_indices),
                "width": np.minimum(
                    np.diff(words.offsets)[nonempty_indices], containment.shingle_words
                ).astype(np.int32),
                "length": window_lengths,
                "keys": pa.ListArray.from_arrays(
                    len(keys) * np.arange(len(nonempty_indices) + 1), keys.T.ravel()
                ),
                "marks": pa.ListArray.from_arrays(
                    counts_to_offsets(set_sizes), hashes.view(np.int64)
                ),
            }
        )


def _compute_document_keys(
    batches: Iterator[pa.RecordBatch],
    sieve: Broadcast,
    partitions: list[tuple[int, int]],
    containment: ContainmentSettings,
) -> Iterator[pa.RecordBatch]:
    """Yield the MinHash values of document windows that may match an item. Windows with no item shingles are skipped."""
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"], letters_and_digits=True)
        prev_width = None
        for width, window_length in partitions:
            if width != prev_width:
                (hashes, offsets), prev_width = words.shingle_hashes(width), width
                # Zero-pad to the full shingle size, as is done for the shingles of short items.
                hashes = reduce(
                    combine,
                    np.zeros(containment.shingle_words - width, np.uint64),
                    hashes,
                )
                hit_positions = sieve.value.passing(hashes)
                hit_rows = np.searchsorted(offsets, hit_positions, side="right") - 1
            window_starts, first_hits = np.unique(
                hit_positions - (hit_positions - offsets[hit_rows]) % window_length,
                return_index=True,
            )
            for chunk in chunk_slices(len(window_starts), _WINDOWS_PER_CHUNK):
                window_rows = hit_rows[first_hits[chunk]]
                window_sizes = np.minimum(
                    window_length, offsets[window_rows + 1] - window_starts[chunk]
                )
                window_hashes = hashes[
                    np.repeat(window_starts[chunk], window_sizes)
                    + positions_in_runs(window_sizes)
                ]
                minhashes = compute_minhashes(
                    window_hashes,
                    counts_to_offsets(window_sizes)[:-1],
                    containment.n_minhashes,
                )
                keys = _salt_hashes_by_partition(minhashes, window_length).ravel()
                candidate_indices = sieve.value.passing(keys)
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(
                            window_rows[candidate_indices % len(window_rows)]
                        ),
                        "key": keys[candidate_indices],
                    }
                )


def _count_shared_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", "item_text"):
        encoded_texts = pa.concat_arrays(
            [batch["text"], batch["item_text"]]
        ).dictionary_encode()
        words = Words.of(encoded_texts.dictionary, letters_and_digits=True)
        get_shingles = cache(words.shingle_set)
        widths = np.minimum(np.diff(words.offsets), width).tolist()
        n_shared, n_item_shingles = [], []
        for doc_index, item_index in (
            encoded_texts.indices.to_numpy().reshape(2, -1).T.tolist()
        ):
            n_shared.append(
                len(
                    get_shingles(item_index, widths[item_index])
                    & get_shingles(doc_index, widths[item_index])
                )
            )
            n_item_shingles.append(len(get_shingles(item_index, widths[item_index])))
        ids = {name: batch[name] for name in ("doc_id", "item_id")}
        yield pa.record_batch(
            ids | {"n_shared": n_shared, "n_item_shingles": n_item_shingles}
        )
