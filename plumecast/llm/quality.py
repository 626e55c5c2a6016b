"""Quality filtering with interpretable rules learned from labelled documents.

Spark computes the statistics and applies the rules as one conditional expression, in a single pass without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, xxhash64

from plumecast.llm.decision_list import Rule, first_matching_rule, learn_rules
from plumecast.llm.frames import broadcast_if_small, text_or_empty
from plumecast.llm.text_statistics import text_counts, text_features

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn an ordered list of rules that reject low-quality documents (label 0).

    Rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash. Null ids, null labels and
    labels with no matching document are ignored; a document with several labels uses the lowest. Returns an empty list
    unless both classes are present.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    id_hash = xxhash64("id")
    sampled_labels = (
        labels.groupBy(col(id_column).alias("id"))
        .agg((F.min(label_column).cast("int") == 0).alias("is_poor"))
        .where(col("is_poor").isNotNull())
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    features = text_features()
    training_rows = (
        texts.join(broadcast_if_small(sampled_labels), "id")
        .select("id", "is_poor", inline(array(text_counts(col("text")))))
        .select(
            id_hash.alias("draw"), "is_poor", array(*features.values()).alias("values")
        )
        .orderBy("draw", "values")
        .limit(max_examples)
        .collect()
    )
    feature_matrix = np.array([row["values"] for row in training_rows], float).reshape(
        -1, len(features)
    )
    return learn_rules(
        dict(zip(features, feature_matrix.T, strict=True)),
        np.array([row["is_poor"] for row in training_rows], bool),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its ``text_counts`` statistics, and the results of the quality checks.

    ``base_failed`` flags texts with fewer than ten words or with over 20% of their words in repeated windows,
    regardless of the rules. ``rejected_by`` is the first matching rule, and ``kept`` is true if both checks pass. A null
    text is treated as empty and therefore fails. Rows are evaluated independently, even if they share an id. Other
    columns are ignored, and empty input produces empty output.
    """
    evaluated = _apply_quality_rules(
        docs.select(id_column, text_column), rules, text_column
    )
    return evaluated.select(
        col("row")[id_column].alias(id_column), *evaluated.columns[1:]
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: Sequence[Rule], *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns unchanged."""
    return _apply_quality_rules(docs, rules, text_column).where("kept").select("row.*")


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], text_column: str
) -> DataFrame:
    # Use a generator (F.inline) so the optimizer doesn't duplicate the count expression in every condition that uses it.
    with_counts = docs.select(
        struct("*").alias("row"), inline(array(text_counts(text_or_empty(text_column))))
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    evaluated = with_counts.withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": first_matching_rule(rules, text_features()),
        }
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
