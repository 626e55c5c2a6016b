"""Exact token counts from a tokenizer compiled into transducers, computed in a single pass without a shuffle."""

import json
import re
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from plumecast.llm.frames import text_or_empty
from plumecast.llm.shingles import split_batches
from plumecast.llm.transducers import BpeMergeTransducer, Sign, find_piece_starts
from plumecast.runtime import distribute_package
from plumecast.sources.files import Location

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)
# Characters that appear literally in the pre-tokenizer regex.
_SPECIAL_CHAR_CLASSES = {
    "stmd": Sign.S_T_M_D,
    "rv": Sign.R_V,
    "e": Sign.E,
    "l": Sign.L,
    "'": Sign.APOSTROPHE,
    " ": Sign.SPACE,
}
_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 32


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer defined in the JSON format of the ``tokenizers`` library.

    Counts match the library's with no added special tokens, truncation or padding. As in the library, a special token
    inside a text counts as one token. Tokenizers that normalise text or use a different pre-tokenizer are rejected.
    """

    def __init__(self, definition: dict, window_chars: int = 2**21):
        _validate_tokenizer(definition)
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        self._merges = [
            tuple(
                part.translate(_CODE_POINT_TO_BYTE).encode("latin-1") for part in pair
            )
            for pair in merge_pairs
        ]
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._window_chars = window_chars
        self._known: dict[bytes, int] = {}

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "TokenCounter":
        """Load a tokenizer from a local path or a URI accessible to Spark."""
        if "://" in path:
            return cls(json.loads(Location(spark, path).read()))
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    @cached_property
    def _merger(self) -> BpeMergeTransducer:
        return BpeMergeTransducer(self._merges)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. All texts are scanned as a single stream, one window at a time."""
        parts = [self._special.split(text) for text in texts]
        # Each part is followed by a one-token sentinel, which either replaces a special token or marks the end of the text.
        stream = "".join(f"{part}\0" for text_parts in parts for part in text_parts)
        sentinel_positions = (
            np.cumsum(
                [len(part) + 1 for text_parts in parts for part in text_parts],
                dtype=np.int64,
            )
            - 1
        )
        text_ends = sentinel_positions[
            np.cumsum([len(text_parts) for text_parts in parts], dtype=np.int64) - 1
        ]
        totals = np.full(len(texts), -1, np.int64)
        for starts, counts in self._scan(stream, sentinel_positions):
            np.add.at(totals, np.searchsorted(text_ends, starts), counts)
        return totals

    def _scan(
        self, stream: str, sentinel_positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and token counts of the pieces in each window.

        A window's last piece may be incomplete, so the next window starts at that piece.
        """
        start, length = 0, self._window_chars
        while start < len(stream):
            window = stream[start : start + length]
            char_classes = _classify_chars(window)
            char_classes[
                sentinel_positions[
                    (start <= sentinel_positions)
                    & (sentinel_positions < start + length)
                ]
                - start
            ] = Sign.END
            boundaries = find_piece_starts(char_classes)
            if start + length >= len(stream):
                boundaries = np.append(boundaries, len(window))
            yield start + boundaries[:-1], self._count_pieces(window, boundaries)
            start = start + boundaries[-1]
            length = self._window_chars if boundaries[-1] else 2 * length

    def _count_pieces(self, window: str, boundaries: np.ndarray) -> np.ndarray:
        encoded = window.encode()
        char_starts = np.flatnonzero(
            np.frombuffer(encoded + b"\0", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(char_starts[boundaries]), pa.py_buffer(encoded)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [
                self._known.get(piece) or self._count_new(piece)
                for piece in distinct_pieces
            ],
            np.int64,
        )
        return counts[pieces.indices.to_numpy()]

    def _count_new(self, piece: bytes) -> int:
        count = self._merger.count(piece)
        if (
            len(piece) <= _MAX_CACHED_PIECE_LENGTH
            and len(self._known) < _MAX_CACHED_PIECES
        ):
            self._known[piece] = count
        return count


def with_token_counts(
    docs: DataFrame, counter: TokenCounter, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column, replacing any existing one. A null or empty text has 0 tokens.

    Long texts are not truncated. Duplicate rows each get their own count, and empty input produces empty output.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    # Python workers cache broadcast values across tasks, so transitions that are already compiled get reused.
    broadcast_counter = spark.sparkContext.broadcast(counter)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        counts = [
            broadcast_counter.value.count(batch["text"].to_pylist())
            for batch in batches
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return docs.withColumn(
        "n_tokens", count_tokens(make_valid_utf8(text_or_empty(text_column)))
    )


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_unsupported_tokens = any(
        token[option]
        for token in definition["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if not (is_plain_bpe and is_byte_level) or modifies_text or has_unsupported_tokens:
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


def _classify_chars(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup_table = np.zeros(max(code_points.max(), 127) + 1, np.uint8)
    distinct_code_points = [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]
    lookup_table[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


@cache
def _classify_char(char: str) -> Sign:
    """Classify a character by probing the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    for chars, char_class in _SPECIAL_CHAR_CLASSES.items():
        if char in chars:
            return char_class
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, char_class in {
        "a": Sign.LETTER,
        "1": Sign.NUMBER,
        "!": Sign.OTHER,
    }.items():
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return Sign.OTHER_SPACE
