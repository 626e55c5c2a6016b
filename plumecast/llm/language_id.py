"""Compression-based language identification: predict the language whose context tree encodes a text in the fewest bits.

Training counts the byte n-grams of all labelled texts. Each task pre-aggregates its n-grams, then Spark sums by
language and n-gram, so a dominant language does not cause skew. The trees are stored unpruned in a table.

Scoring computes the code length of each distinct n-gram once, in the task that holds its branch of the trees. Code
lengths of frequent n-grams are broadcast and summed map-side. Rare n-grams, which cannot be hot keys, are looked up
with a join. Code lengths are summed as integers, so the result does not depend on the frequency threshold.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    unhex,
    when,
    zeroifnull,
)

from plumecast.llm.context_trees import MAX_ORDER, ContextTree, iter_ngrams
from plumecast.llm.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    estimate_task_count,
    releasing_tables,
    materialize,
    text_or_empty,
    unique_column_name,
)
from plumecast.llm.shingles import split_batches
from plumecast.runtime import distribute_package

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_LETTER_PATTERN = r"\p{L}"
_MAX_BUFFERED_NGRAMS = 2**20
_UNITS_PER_BIT = 2**24
_BYTES_PER_SHARD = 4 * 2**20
# A branch holds the contexts that end in the same two bytes. Shorter contexts are shared by all branches.
_N_BRANCHES = 2**16
_MIN_BRANCH_NGRAM = 2**24


@dataclass(frozen=True)
class ContextSettings:
    """Context tree settings.

    ``order`` is the maximum context length in bytes. ``broadcast_bytes`` limits the size of the broadcast code lengths,
    not the size of the model.
    """

    order: int = 4
    broadcast_bytes: int = MAX_BROADCAST_BYTES

    def __post_init__(self) -> None:
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``languages`` sorted by code point, and materialized ``counts`` from ``count_ngrams``."""

    settings: ContextSettings
    languages: tuple[str, ...]
    counts: DataFrame


def fit_language_model(
    docs: DataFrame,
    settings: ContextSettings = ContextSettings(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Build a context tree for each label. Rows with no label or no text are skipped, and duplicate rows all count.

    Other columns are ignored, and empty input yields a model with no languages. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` distinct labels.
    """
    counts = materialize(
        count_ngrams(
            docs, settings.order, text_column=text_column, label_column=label_column
        )
    )
    labels = counts.select("language").distinct().take(MAX_LANGUAGES + 1)
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} holds more than {MAX_LANGUAGES} different labels"
        )
    return LanguageModel(
        settings, tuple(sorted(row.language for row in labels)), counts
    )


def count_ngrams(
    docs: DataFrame,
    order: int,
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Return ``language``, ``gram`` and ``count`` for each n-gram of 1 to ``order`` + 1 bytes in the labelled texts."""
    labelled_df = docs.where(col(label_column).isNotNull()).select(
        col(label_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    sentinel_bits = [1 << 8 * length for length in range(1, order + 2)]
    ngram = col("gram")
    suffixes = array(
        [
            when(ngram >= sentinel, ngram % sentinel + sentinel)
            for sentinel in sentinel_bits
        ]
    )
    return (
        _count_longest_ngrams(labelled_df, order)
        .withColumn("gram", explode(suffixes))
        .where(ngram.isNotNull())
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )


@releasing_tables
def with_code_lengths(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    bits_column: str = "bits",
) -> DataFrame:
    """Add or replace ``bits_column`` with the code length of the full text, in bits, for each language in the model.

    Null or empty text takes zero bits. Identical texts get identical lengths, and empty input yields empty output.
    """
    if not model.languages:
        return docs.withColumn(bits_column, array().cast("array<double>"))
    texts = docs.select(text_or_empty(text_column).alias("text"))
    order = model.settings.order
    ngrams = materialize(
        _count_longest_ngrams(texts.withColumn("language", lit("")), order).drop(
            "language"
        )
    )
    code_lengths = materialize(_compute_code_lengths(ngrams, model))
    is_frequent = _is_frequent(
        ngrams, model.settings.broadcast_bytes // (8 + 8 * len(model.languages))
    )

    frequent_table = code_lengths.where(is_frequent).select("gram", "units").toArrow()
    matrix = (
        pc.list_flatten(frequent_table["units"])
        .to_numpy()
        .reshape(-1, len(model.languages))
    )
    # Pad with zeros so that rare n-grams, which the lookup maps to index -1, add nothing to the sum.
    lookup = pd.Index(frequent_table["gram"].to_numpy()), np.ascontiguousarray(
        np.pad(matrix, ((0, 1), (0, 0))).T
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)
    try:
        partial_sums = texts.withColumn("digest", _text_digest("text")).mapInArrow(
            partial(_sum_frequent_code_lengths, lookup=broadcast_lookup, order=order),
            "digest binary, units array<long>, rare array<long>",
        )
        partial_sums = materialize(
            partial_sums.withColumn("row", monotonically_increasing_id())
        )
    finally:
        broadcast_lookup.destroy()

    lang_indices = range(len(model.languages))
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("gram"))
        .join(code_lengths.where(~is_frequent).hint("merge"), "gram")
        .groupBy("row")
        .agg(array([F.sum(col("units")[i]) for i in lang_indices]).alias("rare_units"))
    )
    bits = array(
        [
            (col("units")[i] + zeroifnull(col("rare_units")[i])) / _UNITS_PER_BIT
            for i in lang_indices
        ]
    )
    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, f"{bits_column}_of_text")
    text_bits = (
        partial_sums.join(rare_sums, "row", "left")
        .select("digest", bits)
        .toDF(digest_col, result_col)
        .distinct()
    )
    # Compute the digest before the join so the text is never shuffled if the caller does not select it.
    joined = docs.withColumn(digest_col, _text_digest(text_column)).join(
        broadcast_if_small(text_bits), digest_col, "left"
    )
    return joined.withColumn(bits_column, col(result_col)).drop(digest_col, result_col)


def predict_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the predicted language's posterior probability under a uniform prior. Ties go to the first language in
    code point order. Only the text is used, and it is never truncated. If it is null or has no letters, or if the model
    has no languages, the result is ``und`` with score 0 and null ``bits_per_byte``.
    """
    text = text_or_empty(text_column)
    bits_col = unique_column_name(docs, "bits")
    n_bytes_col = unique_column_name(docs, "n_bytes")
    sized_df = docs.withColumn(
        n_bytes_col,
        when(text.rlike(_LETTER_PATTERN) & bool(model.languages), octet_length(text)),
    )
    is_classifiable = col(n_bytes_col).isNotNull()
    min_bits = array_min(bits_col)
    best_language = lit(list(model.languages)).cast("array<string>")[
        array_position(bits_col, min_bits) - 1
    ]
    normaliser = aggregate(
        bits_col, lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    prediction_columns = {
        "lang_pred": when(is_classifiable, best_language).otherwise(UNDETERMINED),
        "score": when(is_classifiable, 1 / normaliser).otherwise(0.0),
        "bits_per_byte": min_bits / col(n_bytes_col),
    }
    scored_df = with_code_lengths(
        sized_df, model, text_column=text_column, bits_column=bits_col
    )
    return scored_df.withColumns(prediction_columns).drop(bits_col, n_bytes_col)


def _text_digest(text_column: str) -> Column:
    return unhex(sha2(text_or_empty(text_column), 256))


def _count_longest_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Return ``language``, ``gram`` and ``count``, using the longest available context for each byte of the texts."""
    distribute_package(labelled_df.sparkSession)
    counts = labelled_df.mapInArrow(
        partial(_count_ngram_batches, order=order),
        "language string, gram long, count long",
    )
    return counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _is_frequent(ngrams: DataFrame, capacity: int) -> Column:
    """Return a predicate on ``count`` that selects at most ``capacity`` of the most frequent n-grams."""
    bit_length = F.length(F.bin("count"))
    for n_bits, n_ngrams in sorted(
        ngrams.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_ngrams) < 0:
            return col("count") >= 2**n_bits
    return lit(True)


def _compute_code_lengths(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``gram``, ``count`` and ``units``, the n-gram's fixed-point code length in each language.

    Branches are hash-partitioned into shards. A branch lists each n-gram once, so duplicate texts and frequent words do
    not increase its size.
    """
    n_shards = min(
        max(
            estimate_task_count(table, _BYTES_PER_SHARD)
            for table in (ngrams, model.counts)
        ),
        _N_BRANCHES,
    )
    shard = pmod(F.hash(shiftright("gram", 8) % _N_BRANCHES), lit(n_shards))
    all_shards = sequence(lit(0), lit(n_shards - 1))
    target_shards = when(col("gram") < _MIN_BRANCH_NGRAM, all_shards).otherwise(
        array(shard)
    )
    trees = model.counts.withColumn("shard", explode(target_shards))
    query_ngrams = ngrams.withColumn("shard", shard)
    compute_lengths = partial(_compute_shard_code_lengths, languages=model.languages)
    cogrouped = trees.groupBy("shard").cogroup(query_ngrams.groupBy("shard"))
    return cogrouped.applyInArrow(
        compute_lengths, "gram long, count long, units array<long>"
    )


def _compute_shard_code_lengths(
    trees: pa.Table, wanted: pa.Table, *, languages: tuple[str, ...]
) -> pa.Table:
    wanted = wanted.select(["gram", "count"]).sort_by("gram")
    ngrams = wanted["gram"].to_numpy()
    units = np.empty((wanted.num_rows, len(languages)), np.int64)
    for column, language in zip(units.T, languages, strict=True):
        language_counts = trees.filter(pc.equal(trees["language"], language))
        tree = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["count"].to_numpy()
        )
        column[:] = np.rint(tree.code_lengths(ngrams) * _UNITS_PER_BIT)
    return wanted.append_column(
        "units", _to_list_array(units.ravel(), np.full(len(units), len(languages)))
    )


def _sum_frequent_code_lengths(
    batches: Iterator[pa.RecordBatch], lookup: Broadcast, order: int
) -> Iterator[pa.RecordBatch]:
    """For each text, sum the code lengths of its frequent n-grams per language and collect its rare n-grams."""
    frequent_index, code_lengths = lookup.value
    for batch in split_batches(batches, "text"):
        units = np.zeros((len(batch), len(code_lengths)), np.int64)
        n_rare = np.zeros(len(batch), np.int64)
        rare_ngrams = [np.empty(0, np.int64)]
        for ngrams, rows, starts in iter_ngrams(batch["text"], order):
            indices = frequent_index.get_indexer(ngrams)
            for column, language_lengths in zip(units.T, code_lengths, strict=True):
                column[rows] += np.add.reduceat(language_lengths.take(indices), starts)
            n_rare[rows] += np.add.reduceat(indices < 0, starts, dtype=np.int64)
            rare_ngrams.append(ngrams[indices < 0])
        sums = _to_list_array(units.ravel(), np.full(len(batch), len(code_lengths)))
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "units": sums,
                "rare": _to_list_array(np.concat(rare_ngrams), n_rare),
            }
        )


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), values)


def _count_ngram_batches(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    buffers, n_buffered = defaultdict(list), 0
    for batch in batches:
        for language in batch["language"].unique():
            for ngrams, _, _ in iter_ngrams(
                batch["text"].filter(pc.equal(batch["language"], language)), order
            ):
                buffers[language].append(ngram_counts := np.unique_counts(ngrams))
                n_buffered += len(ngram_counts.values)
                if n_buffered > _MAX_BUFFERED_NGRAMS:
                    yield from map(_merge_ngram_counts, buffers, buffers.values())
                    buffers, n_buffered = defaultdict(list), 0
    yield from map(_merge_ngram_counts, buffers, buffers.values())


def _merge_ngram_counts(
    language: pa.Scalar, parts: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ngrams, counts = map(np.concatenate, zip(*parts, strict=True))
    indices, uniques = pd.factorize(ngrams)
    totals = np.bincount(indices, counts).astype(np.int64)
    return pa.record_batch(
        {
            "language": pa.repeat(language, len(uniques)),
            "gram": uniques,
            "count": totals,
        }
    )
