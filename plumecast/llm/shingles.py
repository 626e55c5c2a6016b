"""Word tokenization, shingling and MinHash for batches of texts, for use inside Arrow tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2**20
# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)
_NON_WORD_PATTERN = r"[^\pL\pM\pN]"


def split_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about 1 MiB of text, to keep intermediate arrays small."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in text_columns
        )
        _, starts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // _SLICE_BYTES, return_index=True
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(count)`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def combine(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit sequence hash in ``state``."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as vocabulary indices: text ``i`` is ``numbers[offsets[i]:offsets[i + 1]]``.

    A shingle is a sequence of ``width`` consecutive words. A shorter text has a single shingle containing all its
    words, and a text without words has none.
    """

    vocabulary: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, letters_and_digits: bool = False) -> "Words":
        """Tokenize texts by splitting on ASCII whitespace and lowercasing ASCII letters.

        With ``letters_and_digits``, all letters are lowercased and non-alphanumeric characters also act as delimiters.
        In scripts written without spaces, each character then becomes a word.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        offsets = counts_to_offsets(tokens.value_lengths().to_numpy())
        if letters_and_digits:
            subtokens = _split_on_punctuation(vocabulary)
            counts = subtokens.value_lengths().to_numpy()[word_ids]
            word_ids = np.repeat(
                subtokens.offsets.to_numpy()[word_ids], counts
            ) + positions_in_runs(counts)
            vocabulary = subtokens.flatten()
            offsets = counts_to_offsets(counts)[offsets]
        empty_indices = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[word_ids]
        )
        words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return cls(
            words,
            np.delete(word_ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def shingle_set(self, row: int, width: int) -> set[tuple[bytes, ...]]:
        """Return the shingles of one text as word tuples rather than hashes."""
        words = self.vocabulary[
            self.numbers[self.offsets[row] : self.offsets[row + 1]]
        ].tolist()
        return set(
            zip(
                *(words[shift:] for shift in range(min(width, len(words)))),
                strict=False,
            )
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )
        return vocabulary_hashes[self.numbers]

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles in text order, including duplicates, and the per-text offsets."""
        n_words = np.diff(self.offsets)
        # Zero-pad each text so that one shorter than the shingle width still yields a full shingle.
        padded = np.insert(self._word_hashes, np.repeat(self.offsets[1:], width), 0)
        n_positions = max(len(padded) - width, 0)
        state = np.zeros(n_positions, np.uint64)
        for shift in range(width):
            state = combine(state, padded[shift : shift + n_positions])
        shingle_counts = np.maximum(n_words - width + 1, n_words > 0)
        text_starts = self.offsets[:-1] + width * np.arange(len(n_words))
        return state[
            np.repeat(text_starts, shingle_counts) + positions_in_runs(shingle_counts)
        ], counts_to_offsets(shingle_counts)


def _split_on_punctuation(words: pa.Array) -> pa.ListArray:
    words = pc.utf8_lower(words)
    needs_split = pc.or_(
        pc.invert(pc.utf8_is_alnum(words)),
        pc.match_substring_regex(words, f"[{_UNSPACED_SCRIPTS}]"),
    )
    space_delimited = pc.replace_substring_regex(
        words.filter(needs_split),
        f"{_NON_WORD_PATTERN}+|([{_UNSPACED_SCRIPTS}])",
        r" \1 ",
    )
    return pc.ascii_split_whitespace(
        pc.replace_with_mask(
            words, needs_split, pc.ascii_trim_whitespace(space_delimited)
        )
    )


def sorted_unique_hashes(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the distinct hashes of each text in ascending order."""
    sorted_runs = (
        np.sort(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return [
        np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in sorted_runs
    ]


def compute_minhashes(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Compute ``count`` MinHash values (rows) for each run of hashes (columns). A run ends where the next starts."""
    signatures = np.empty((count, len(starts)), np.uint64)
    permuted = np.empty_like(hashes)
    for row, multiplier in zip(signatures, _minhash_multipliers(count), strict=True):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    return signatures


@cache
def _minhash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers. Multiplying by an odd number permutes the 64-bit integers."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"minhash", seed) | 1 for seed in range(count)],
        np.uint64,
    )
