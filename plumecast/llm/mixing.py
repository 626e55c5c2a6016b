"""Weighted sampling of data sources using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative size of
its queue up to and including it, divided by the source's target. All documents are range-sorted by finish time and the
sequence is truncated at the budget, so any contiguous slice contains the sources in their target proportions.

Documents are never split. If a document exceeds its source's target and stopping there would leave the source short by
more than the tolerance, it is skipped and the queue continues with documents that fit. Other sources fill the remaining
budget, exceeding their own targets by at most the same tolerance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from plumecast.llm.frames import (
    WORD,
    broadcast_if_small,
    hash_range_id,
    text_or_empty,
    unique_column_name,
    with_range_partition_id,
    with_exclusive_prefix_sum,
)
from plumecast.runtime import checkpoint_dataframe


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    - ``sizes``: ``doc_id``, ``source`` and ``size`` of every input row;
    - ``targets``: ``source``, ``source_size`` and ``target``;
    - ``schedule``: ``doc_id``, ``source``, ``epoch``, ``finish_time`` and ``offset`` of every sampled occurrence of a
      document, where ``offset`` is the cumulative size of all preceding documents in the mix;
    - ``seed``: the random seed used to shuffle the queues.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``sizes`` with each row's source size, source target, ``n_copies`` and sampled size (``taken``)."""
        sample_counts = self.schedule.groupBy(
            _document_join_key().alias("document")
        ).count()
        n_copies = coalesce("count", lit(0))
        return (
            _join_on_source(self.sizes, self.targets)
            .join(sample_counts, _document_join_key() == col("document"), "left")
            .withColumns({"taken": n_copies * col("size"), "n_copies": n_copies})
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
            )
        )

    def documents(self, docs: DataFrame, offset_column: str | None = None) -> DataFrame:
        """Return each row of ``docs`` once per time it was sampled. ``docs`` may be a subset of the planned rows.

        The mix includes each queue up to a cutoff, minus any skipped documents. A row's queue position can be computed
        from the row itself, which avoids shuffling the text. Set ``offset_column`` to add each occurrence's offset in
        the mix; this requires joining the text with the full schedule.
        """
        if offset_column:
            key_name = unique_column_name(docs, "document")
            offset_name = unique_column_name(docs, "offset")
            offsets = self.schedule.select(
                _document_join_key().alias(key_name), col("offset").alias(offset_name)
            )
            mixed = docs.join(
                offsets.hint("shuffle_hash"), _document_join_key() == col(key_name)
            )
            return mixed.withColumn(offset_column, col(offset_name)).drop(
                key_name, offset_name
            )

        cutoff_name = unique_column_name(docs, "end")
        sample_key_name = unique_column_name(docs, "use")
        max_shuffle_key = F.max(_shuffle_key(self.seed, col("epoch"))).alias("draw")
        cutoffs = self.schedule.groupBy("source", "epoch").agg(max_shuffle_key)
        cutoffs = broadcast_if_small(cutoffs.select(struct("*").alias(cutoff_name)))
        cutoff = col(cutoff_name)
        within_cutoff = col("source").eqNullSafe(cutoff["source"]) & (
            _shuffle_key(self.seed, cutoff["epoch"]) <= cutoff["draw"]
        )
        sample_key = struct("doc_id", "source", cutoff["epoch"].alias("epoch"))
        sampled = self.schedule.select(
            struct("doc_id", "source", "epoch").alias(sample_key_name)
        )
        skipped = (
            self.sizes.join(cutoffs, within_cutoff)
            .select(sample_key.alias(sample_key_name))
            .subtract(sampled)
        )
        candidates = docs.join(cutoffs, within_cutoff)
        return candidates.join(
            broadcast_if_small(skipped), sample_key == col(sample_key_name), "left_anti"
        ).drop(cutoff_name)


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` for every row. ``size`` defaults to the word count of ``text``."""
    size = regexp_count(text_or_empty("text"), lit(WORD)) if size is None else size
    return checkpoint_dataframe(
        docs.select(
            "doc_id", "source", greatest(size, lit(0)).cast("long").alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    order = [asc_nulls_last("source")]
    sources = with_range_partition_id(sizes.select("source").distinct(), "range", order)
    ranked = with_exclusive_prefix_sum(
        sources, "rank", lit(1), ranges="range", order=order
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    *,
    max_epochs: int = 2,
    tolerance: float = 0.01,
    seed: int = 0
) -> MixPlan:
    """Allocate ``budget`` across sources by ``weights`` (``source``, ``weight``), using at most ``max_epochs`` epochs.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. Null is treated as a regular source. Sources without a positive weight and documents of size 0
    are never sampled. Rows with the same id and source, including nulls, are sampled together as one document. Ties are
    broken by source. Each source's sampled size is within a relative ``tolerance`` of its target, unless none of its
    remaining documents fits. The plan is deterministic for the same rows and seed. Other columns are ignored, and empty
    input produces an empty plan.
    """
    if max_epochs < 1 or budget < 0:
        raise ValueError(
            "max_epochs must be at least 1, and the budget must not be negative"
        )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_on_source(
        sources,
        weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight")),
    )
    weighted = checkpoint_dataframe(
        weighted.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    targets = broadcast_if_small(_compute_capped_targets(weighted, budget, max_epochs))

    order = ["finish_time", "source", "doc_id", "epoch"]
    finish_times = with_range_partition_id(
        _compute_finish_times(sizes, targets, max_epochs, tolerance, seed),
        "range",
        order,
    )
    with_offsets = with_exclusive_prefix_sum(
        finish_times, "offset", col("size"), ranges="range", order=order
    )
    schedule = with_offsets.where(col("offset") + col("size") <= budget)
    return MixPlan(
        sizes,
        targets,
        schedule.select("doc_id", "source", "epoch", "finish_time", "offset"),
        seed,
    )


def _compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the allocation per unit weight until uncapped sources use up the budget."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source", "source_size", least(weight * level, cap).alias("target")
            )
        level = next_level


def _compute_finish_times(
    sizes: DataFrame, targets: DataFrame, max_epochs: int, tolerance: float, seed: int
) -> DataFrame:
    shuffle_key, size, cumulative_size, target = _shuffle_key(seed, col("epoch")), *map(
        col, ("size", "served", "target")
    )
    queued = (
        _join_on_source(
            sizes.where(size > 0)
            .groupBy("doc_id", "source")
            .agg(F.sum(size).alias("size")),
            targets,
        )
        .where(target > 0)
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumns(
            {
                "draw": shuffle_key,
                "range": struct("epoch", hash_range_id(shuffle_key)),
                "reached": lit(0),
            }
        )
    )
    finalized_dfs = []
    fits = cumulative_size <= target
    remaining = target - col("reached")
    while True:
        with_totals = with_exclusive_prefix_sum(
            queued,
            "served",
            size,
            groups=["source"],
            ranges="range",
            order=["draw", "doc_id"],
        )
        with_totals = checkpoint_dataframe(
            with_totals.withColumn(
                "served", col("reached") + cumulative_size + size
            ).drop("reached")
        )
        filled_size = coalesce(
            F.max(when(fits, cumulative_size)), F.min(cumulative_size - size)
        ).alias("reached")
        progress = with_totals.groupBy("source", "target").agg(
            filled_size, F.min(when(~fits, size)).alias("least_size")
        )
        underfilled = progress.where(
            (remaining > tolerance * target) & (col("least_size") <= remaining)
        )
        if underfilled.isEmpty():
            samples = reduce(DataFrame.unionByName, finalized_dfs, with_totals).where(
                cumulative_size <= (1 + tolerance) * target
            )
            return samples.select(
                "doc_id",
                "source",
                "epoch",
                "size",
                (cumulative_size / target).alias("finish_time"),
            )
        with_progress = _join_on_source(
            with_totals, broadcast_if_small(underfilled.select("source", "reached"))
        )
        finalized_dfs.append(
            with_progress.where(fits | remaining.isNull()).drop("reached")
        )
        queued = with_progress.where(~fits & (size <= remaining)).drop("served")


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """Return the pseudorandom sort key that orders a source's queue within an epoch."""
    return xxhash64(lit(seed), epoch, "doc_id")


def _document_join_key() -> Column:
    """Return a null-safe join key on ``doc_id`` and ``source``."""
    return struct("doc_id", "source")


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    renamed = per_source_df.withColumnRenamed("source", "of_source")
    return df.join(renamed, col("source").eqNullSafe(col("of_source")), "left").drop(
        "of_source"
    )
