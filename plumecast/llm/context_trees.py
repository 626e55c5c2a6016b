"""Byte-level context trees that compute code lengths using prediction by partial matching (Cleary and Witten, 1984).

An n-gram is a byte and its preceding bytes, packed into one integer with a leading sentinel bit. ``ngram >> 8`` is its
context, the empty context is 1, and a tree is a sorted array in which the children of each context are contiguous.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_ORDER = 6

_N_SYMBOLS = 256
_BYTES_PER_CHUNK = 2**20


class ContextTree:
    """A static PPM model built from one language's n-gram counts. Every suffix of an n-gram must also be present.

    Escapes follow method C (Moffat, 1990): a context's escape count is its number of distinct bytes. After an escape,
    bytes seen in the longer context are excluded. Escaping the empty context gives a uniform distribution over the rest.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(ngrams)
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices].astype(float)
        self._contexts, starts, self._escapes = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        self._weights = np.add.reduceat(self._counts, starts) + self._escapes

        # Precompute each context's backoff weight: the next shorter context's total after excluding this context's bytes.
        lengths = (
            np.searchsorted(
                1 << 8 * np.arange(MAX_ORDER + 2), self._grams, side="right"
            )
            - 1
        )
        suffixes = ngram_suffixes(self._grams, np.maximum(lengths - 1, 1))
        excluded_counts = np.add.reduceat(
            self._counts[np.searchsorted(self._grams, suffixes)], starts
        )
        backoff_weights = (
            self._weights[np.searchsorted(self._contexts, suffixes[starts] >> 8)]
            - excluded_counts
        )
        self._weights_after_escape = np.where(
            self._contexts == 1, _N_SYMBOLS - self._escapes, backoff_weights
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probabilities = np.ones(len(ngrams))
        weights = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for length in range(MAX_ORDER + 1, 0, -1):
            active = np.flatnonzero(is_pending & (ngrams >= 1 << 8 * length))
            context_indices, has_context = _search_sorted_keys(
                self._contexts, ngram_suffixes(ngrams[active] >> 8, length - 1)
            )
            active = active[has_context]
            context_indices = context_indices[has_context]
            ngram_indices, has_ngram = _search_sorted_keys(
                self._grams, ngram_suffixes(ngrams[active], length)
            )
            totals = np.where(
                weights[active] > 0, weights[active], self._weights[context_indices]
            )
            probabilities[active] *= (
                np.where(
                    has_ngram,
                    self._counts[ngram_indices],
                    self._escapes[context_indices],
                )
                / totals
            )
            weights[active], is_pending[active] = (
                self._weights_after_escape[context_indices],
                ~has_ngram,
            )
        probabilities[is_pending] /= weights[is_pending]
        return -np.log2(probabilities)


def ngram_suffixes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Truncate packed n-grams to their last ``length`` bytes."""
    sentinel_bit = 1 << 8 * length
    return ngrams & sentinel_bit - 1 | sentinel_bit


def iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Generate one n-gram per byte of ``texts``, with up to ``order`` bytes of context, in bounded-size chunks.

    Each chunk yields the n-grams, the indices of their source rows, and each row's start offset in the n-gram array.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    for start in range(offsets[0], offsets[-1], _BYTES_PER_CHUNK):
        end = min(start + _BYTES_PER_CHUNK, offsets[-1])
        padded = (
            texts.buffers()[2][max(start - 7, 0) : end]
            .to_pybytes()
            .rjust(end - start + 7)
        )
        ngrams = ngram_suffixes(
            np.ndarray(end - start, ">i8", padded, strides=1), order + 1
        )
        # A text's first bytes have less context. Positions can overlap for short texts, so apply the shortest context last.
        for context_len in reversed(range(order)):
            positions = (
                offsets[
                    (start <= offsets + context_len) & (offsets + context_len < end)
                ]
                + context_len
                - start
            )
            ngrams[positions] = ngram_suffixes(ngrams[positions], context_len + 1)
        bounds = offsets.clip(start, end) - start
        row_indices = np.flatnonzero(np.diff(bounds))
        yield ngrams, row_indices, bounds[row_indices]


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries
