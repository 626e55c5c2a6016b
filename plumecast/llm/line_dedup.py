"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is *common* if it meets the minimum
length and document count. A common key is retained only in its *keeper*, the document with the largest ID that has it.

A ``LineIndex`` has three tables, keyed by a 128-bit hash of the key:

- ``references``: the documents that contain each key, so a document can be deleted by ID alone;
- ``counts``: each key's exact document count and keeper;
- ``filters``: a cuckoo filter of the common keys for each key shard.

The counts determine exactly when a key enters or leaves a filter, which makes filter deletions safe. The filters
discard most lines before the join with the counts, and that join removes their false positives.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plumecast.llm.cuckoo import CuckooFilter
from plumecast.llm.frames import (
    bind_once,
    broadcast_if_small,
    split_by_id,
    text_or_empty,
    unique_column_name,
    filter_by_ids,
    exclude_by_ids,
)
from plumecast.llm.shingles import positions_in_runs, split_batches
from plumecast.runtime import checkpoint_dataframe, distribute_package
from plumecast.sources.files import Location
from plumecast.sources.tables import empty_table

_KEY_COLUMNS = ["key_high", "key_low"]
_TABLE_SCHEMAS = {
    "references": "key_high long, key_low long, doc_id long",
    "counts": "key_high long, key_low long, n_docs long, keeper long",
    "filters": "shard int, tables array<binary>",
}
_LINE_SCHEMA = "doc_id long, text_hash long, line_no int, key_high long, key_low long"
_MAX_PROBES_PER_GROUP = 500_000


@dataclass(frozen=True)
class LineDedupSettings:
    """A key is common if it has at least ``min_chars`` code points and appears in at least ``min_docs`` documents.

    A task holds one shard's filter in memory at a time, so allow one shard per million common keys.
    """

    min_chars: int = 40
    min_docs: int = 5
    n_shards: int = 256

    def __post_init__(self) -> None:
        if min(self.min_chars, self.min_docs, self.n_shards) < 1:
            raise ValueError("every setting must be at least 1")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents (``doc_id``, ``text``). Updates return a new index."""

    settings: LineDedupSettings
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, settings: LineDedupSettings = LineDedupSettings()
    ) -> "LineIndex":
        distribute_package(spark)
        return cls(
            settings,
            *(empty_table(spark, schema) for schema in _TABLE_SCHEMAS.values()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        distribute_package(spark)
        settings = LineDedupSettings(
            **json.loads(Location(spark, f"{folder}/settings.json").read())
        )
        tables = (
            spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(settings, *tables)

    def save(self, folder: str) -> None:
        """Write the index, with all updates, to a new directory. Settings are written last as a commit marker."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        Location(self.counts.sparkSession, f"{folder}/settings.json").create(
            json.dumps(asdict(self.settings)).encode()
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of ``docs`` to the index.

        Inserts are idempotent: each ID counts once per key. Rows with a null ID are ignored. To replace a document's
        text, delete the document first.
        """
        incoming_refs = (
            self._lines(docs)
            .where(col("doc_id").isNotNull())
            .select(*_KEY_COLUMNS, "doc_id")
            .distinct()
        )
        new_refs = checkpoint_dataframe(
            incoming_refs.join(self.references, [*_KEY_COLUMNS, "doc_id"], "left_anti")
        )
        n_before = coalesce("n_before", lit(0))
        changed_counts = (
            _count_references(new_refs)
            .join(
                self.counts.toDF(*_KEY_COLUMNS, "n_before", "keeper_before"),
                _KEY_COLUMNS,
                "left",
            )
            .withColumns(
                {
                    "n_docs": n_before + col("n_docs"),
                    "keeper": greatest("keeper", "keeper_before"),
                }
            )
            .select(*_KEY_COLUMNS, "n_docs", "keeper", n_before.alias("n_before"))
        )
        return self._updated(self.references.union(new_refs), changed_counts)

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Remove the documents in the ``doc_id`` column as if they had never been inserted. Unknown IDs are ignored."""
        ids = ids.select("doc_id")
        remaining_refs = exclude_by_ids(self.references, "doc_id", ids)
        affected_keys = broadcast_if_small(
            filter_by_ids(self.references, "doc_id", ids)
            .select(_KEY_COLUMNS)
            .distinct()
        )
        changed_counts = (
            self.counts.join(affected_keys, _KEY_COLUMNS)
            .select(*_KEY_COLUMNS, col("n_docs").alias("n_before"))
            .join(
                _count_references(remaining_refs.join(affected_keys, _KEY_COLUMNS)),
                _KEY_COLUMNS,
                "left",
            )
            .fillna({"n_docs": 0})
        )
        return self._updated(remaining_refs, changed_counts)

    def dropped_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and zero-based ``line_no`` for common lines outside their keeper."""
        common_keys = checkpoint_dataframe(
            self.counts.where(col("n_docs") >= self.settings.min_docs)
        )
        return (
            self._passing_filters(checkpoint_dataframe(self._lines(docs)))
            .join(common_keys, _KEY_COLUMNS)
            .where(~col("doc_id").eqNullSafe(col("keeper")))
            .select("doc_id", "text_hash", "line_no")
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove ``dropped_lines`` from each row's ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

        Lines are split and rejoined on line feeds. Null text counts as one empty line and is returned as an empty
        string. Rows with a null ID lose all common lines, and duplicate rows are cleaned identically. Other columns are
        preserved unless their names collide with the new ones. The documents do not have to be in the index, and empty
        input yields empty output.
        """
        version_col = unique_column_name(docs, "version")
        line_nos_col = unique_column_name(docs, "line_nos")
        lines_to_drop = checkpoint_dataframe(
            self.dropped_lines(docs)
            .groupBy(struct("doc_id", "text_hash").alias(version_col))
            .agg(collect_set("line_no").alias(line_nos_col))
        )
        text = text_or_empty("text")

        def join_retained_lines(lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), line_nos_col
            )
            return array_join(
                transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        output_columns = {
            "text": when(col(line_nos_col).isNull(), text).otherwise(
                bind_once(split(text, "\n"), join_retained_lines)
            ),
            "n_lines": size(split(text, "\n")).cast("long"),
            "n_dropped": coalesce(array_size(line_nos_col), lit(0)).cast("long"),
        }
        affected_df, unaffected_df = split_by_id(
            docs, "doc_id", lines_to_drop.select(f"{version_col}.doc_id")
        )
        joined = affected_df.join(
            lines_to_drop.hint("shuffle_hash"),
            struct(*_document_version_key()) == col(version_col),
            "left",
        )
        return (
            joined.unionByName(unaffected_df, allowMissingColumns=True)
            .withColumns(output_columns)
            .drop(version_col, line_nos_col)
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            *_document_version_key(), text_or_empty("text").alias("text")
        )
        return texts.mapInArrow(
            partial(_hash_long_lines, min_chars=self.settings.min_chars), _LINE_SCHEMA
        )

    def _shard(self) -> Column:
        return pmod("key_high", lit(self.settings.n_shards)).cast("int").alias("shard")

    def _updated(self, references: DataFrame, changed_counts: DataFrame) -> "LineIndex":
        """Upsert the changed counts and update the filters for keys that crossed the ``min_docs`` threshold."""
        changed_counts = checkpoint_dataframe(changed_counts)
        upserts = changed_counts.where(col("n_docs") > 0).select(self.counts.columns)
        counts = self.counts.join(changed_counts, _KEY_COLUMNS, "left_anti").union(
            upserts
        )
        was_common, is_common = (
            col(name) >= self.settings.min_docs for name in ("n_before", "n_docs")
        )
        filter_updates = changed_counts.where(was_common != is_common).select(
            self._shard(), "key_low", is_common.alias("enters")
        )
        cogrouped = self.filters.groupBy("shard").cogroup(
            filter_updates.groupBy("shard")
        )
        filters = checkpoint_dataframe(
            cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        return replace(self, references=references, counts=counts, filters=filters)

    def _passing_filters(self, lines: DataFrame) -> DataFrame:
        """Return the lines whose key may be common.

        Each shard's lines are salted into evenly sized slices, and the shard's filter is replicated to every slice.
        """
        lines = lines.select("*", self._shard())
        n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slice_size = min(lines.count() // n_partitions + 1, _MAX_PROBES_PER_GROUP)
        slice_counts = lines.groupBy("shard").agg(
            ceil(count("*") / slice_size).alias("n_slices")
        )
        slice_counts = broadcast_if_small(slice_counts)

        probes = lines.join(slice_counts, "shard").withColumn(
            "slice", pmod(xxhash64("doc_id", "line_no"), "n_slices")
        )
        all_slices = explode(sequence(lit(0), col("n_slices") - 1))
        filter_replicas = self.filters.join(slice_counts, "shard").select(
            "shard", all_slices.alias("slice"), "tables"
        )
        cogrouped = filter_replicas.groupBy("shard", "slice").cogroup(
            probes.drop("n_slices").groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(_probe_filter, _LINE_SCHEMA)


def drop_common_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Index ``docs`` and remove their common lines. Documents may be any length; see ``LineIndex.clean``."""
    return LineIndex.empty(docs.sparkSession, settings).insert(docs).clean(docs)


def _document_version_key() -> tuple[Column, Column]:
    """Return the composite key that line numbers refer to. The text hash distinguishes texts that share an ID."""
    return col("doc_id").cast("long").alias("doc_id"), xxhash64(
        text_or_empty("text")
    ).alias("text_hash")


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(_KEY_COLUMNS).agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _hash_long_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        long_line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_bytes = (
            keys.take(long_line_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        high, low = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8")
            .reshape(-1, 2)
            .T
        )
        line_nos = positions_in_runs(lines.value_lengths().to_numpy())[
            long_line_indices
        ].astype(np.int32)
        doc_keys = batch.drop_columns("text").take(
            pc.list_parent_indices(lines).take(long_line_indices)
        )
        yield pa.record_batch(
            [*doc_keys.columns, line_nos, high, low],
            [*doc_keys.column_names, "line_no", *_KEY_COLUMNS],
        )


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(stored["tables"][0].as_py() if stored.num_rows else None)


def _update_filter(
    key: tuple[pa.Scalar, ...], stored: pa.Table, crossings: pa.Table
) -> pa.Table:
    cuckoo_filter = _load_filter(stored)
    keys = crossings["key_low"].to_numpy()
    is_insert = crossings["enters"].to_numpy()
    cuckoo_filter.remove(np.sort(keys[~is_insert]))
    cuckoo_filter.add(np.sort(keys[is_insert]))
    tables = pa.array([cuckoo_filter.to_bytes()], pa.list_(pa.binary()))
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "tables": tables})


def _probe_filter(stored: pa.Table, lines: pa.Table) -> pa.Table:
    return lines.drop_columns(["shard", "slice"]).filter(
        _load_filter(stored).contains(lines["key_low"].to_numpy())
    )
