"""Spark expressions for text statistics and the ratio features used by quality rules."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from plumecast.llm.frames import WORD, bind_once

REPEAT_WINDOW = 5

# Maps each ratio feature to its (numerator, denominator) count columns.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "unusual_sign_share": ("n_unusual_signs", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of long counts over the full text, which must not be null. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``, the number of code points in words;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_unusual_signs``: characters other than letters,
      digits, whitespace, full stops, commas, hyphens and apostrophes;
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words inside a five-word window that occurs more than once, including its first occurrence.
    """

    def build_counts(words: Column, hashes: Column, lines: Column) -> Column:
        counts_by_name = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                _window_hashes(hashes), partial(_count_words_in_repeated_windows, words)
            ),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_unusual_signs": regexp_count(text, lit(r"[^\p{L}\s\p{M}\p{N}.,'’-]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts_by_name.items())
        )

    def build_counts_from_words(words: Column) -> Column:
        word_hashes = transform(words, lambda word: xxhash64(word))
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return bind_once(
            word_hashes,
            lambda hashes: bind_once(
                non_blank_lines, lambda lines: build_counts(words, hashes, lines)
            ),
        )

    return bind_once(regexp_extract_all(text, lit(WORD), 0), build_counts_from_words)


def text_features() -> dict[str, Column]:
    """Return the features for quality rules, computed from the count columns. A ratio with a zero denominator is 0."""
    ratios = {
        name: coalesce(try_divide(*operands), lit(0.0))
        for name, operands in _RATIOS.items()
    }
    return {**ratios, "n_words": col("n_words").cast("double")}


def _window_hashes(hashes: Column) -> Column:
    """Hash every sliding window in text order by combining the hashes of 1-, 2- and 4-grams."""

    def combine_hashes(
        left_hashes: Column, offset: int, right_hashes: Column
    ) -> Column:
        shifted = F.slice(right_hashes, offset + 1, size(right_hashes))
        return zip_with(
            left_hashes,
            shifted,
            lambda left, right: shiftleft(left, offset).bitwiseXOR(right),
        )

    four_gram_hashes = bind_once(
        combine_hashes(hashes, 1, hashes),
        lambda bigram_hashes: combine_hashes(bigram_hashes, 2, bigram_hashes),
    )
    return F.slice(
        combine_hashes(four_gram_hashes, 4, hashes),
        1,
        greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0)),
    )


def _count_words_in_repeated_windows(words: Column, window_hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Most texts have no duplicate hashes and skip the comparison. Otherwise, only windows with a duplicate hash are
    compared word for word.
    """

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    # Pack 32 bits of the hash and the start position into one long, which sorts much faster than a struct.
    packed = transform(
        window_hashes,
        lambda window_hash, index: shiftleft(window_hash, 32).bitwiseOR(index + 1),
    )
    candidates = transform(
        _filter_duplicates_by_key(packed, lambda value: shiftright(value, 32)),
        unpack_window,
    )
    starts = sort_array(
        _filter_duplicates_by_key(candidates, lambda window: window["words"])["start"]
    )
    has_duplicate_hash = size(array_distinct(window_hashes)) < size(window_hashes)
    return when(has_duplicate_hash, bind_once(starts, _count_covered_words)).otherwise(
        0
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once.

    The key must be a prefix of the item, so that sorting makes duplicates adjacent.
    """

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: key(item).isin(
                [key(get(sorted_items, index + offset)) for offset in (-1, 1)]
            ),
        )

    return bind_once(sort_array(items), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps only once."""
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, words: acc + words)
