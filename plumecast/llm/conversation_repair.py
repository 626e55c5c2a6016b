"""Repair conversations to match the role grammar: an optional system turn, then alternating user and assistant turns.

A turn is *blank* if it is empty or all ASCII whitespace, otherwise a *duplicate* if the same role and text appear earlier
in the conversation, otherwise *truncated* unless its last non-whitespace character is one of ``.!?``. Blank and duplicate
turns are deleted. The rest are kept, assigned another role or deleted, and empty turns are inserted, so as to minimize
the total edit cost (see ``audits``).

The unit of work is a *segment* with a bounded number of turns. A typical conversation fits in one segment; longer ones
are range-partitioned and sorted into several. Each of those is summarized by its minimum-cost transitions between grammar
states, the best path through the transitions determines each segment's entry and exit state, and all segments are then
edited in parallel. Edits are computed in Python from a one-character code per turn, while the text stays in Spark.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    isnull,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from plumecast.llm import audits
from plumecast.llm.frames import materialize, filter_by_ids, exclude_by_ids
from plumecast.runtime import distribute_package

SEGMENT_TURNS = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")

_WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_SENTENCE_TERMINATORS = ".!?"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_COUNT_COLUMNS = (*FAULT_TYPES, "illegal", "cost")
_EDITED_TURN_TYPE = pa.struct(
    {"source": pa.int32(), "role": pa.string(), "edit": pa.string()}
)
_EDIT_RESULT_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_EDITED_TURN_TYPE)}
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.string(),
            "exit": pa.string(),
            "cost": pa.int64(),
            "rank": pa.int32(),
        }
    )
)
_PATH_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "entry": pa.string(),
        "exit": pa.string(),
    }
)
_MERGED_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
)


@dataclass(frozen=True)
class RepairResult:
    """The edited segments of all conversations, materialized as a table in the shared directory."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text`` and a one-letter ``edit`` code."""
        lengths = self.segments.where("is_split").select(
            "conv_id", "segment", size("repaired").alias("length")
        )
        offsets = lengths.withColumn(
            "offset", F.sum("length").over(_segment_window()) - col("length")
        )
        segments_with_offsets = self.segments.where("NOT is_split").unionByName(
            _null_safe_join(
                self.segments.where("is_split"), offsets, "conv_id", "segment"
            ),
            allowMissingColumns=True,
        )
        turn_index = coalesce("offset", lit(0)) + col("pos")
        return segments_with_offsets.select("*", posexplode("repaired")).select(
            "conv_id", turn_index.alias("turn"), "col.*"
        )

    def report(self, expected_ids: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, or per ``conv_id`` in ``expected_ids`` with zero counts if it has no turns.

        ``gaps`` counts the missing turn numbers between the minimum and maximum, and is null if it overflows a long.
        ``illegal`` counts invalid role transitions between adjacent turns. ``audit`` lists the one-letter edit codes
        in order, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
        """
        unsplit_stats = self.segments.where("NOT is_split").withColumn(
            "repaired_sha256", sha2(_format_transcript(), 256)
        )
        merged_stats = _merge_segments(self.segments.where("is_split"))
        stats = unsplit_stats.select(merged_stats.columns).union(merged_stats)
        if expected_ids is not None:
            stats = _null_safe_join(
                expected_ids.select("conv_id").distinct(), stats, "conv_id", how="left"
            )
        turn_span = col("last_turn").cast("decimal(20)") - col("first_turn") + 1
        return stats.select(
            "conv_id",
            coalesce(turn_span - col("n_numbers"), lit(0))
            .try_cast("long")
            .alias("gaps"),
            *(
                coalesce(name, lit(0)).cast("long").alias(name)
                for name in _COUNT_COLUMNS
            ),
            coalesce("audit", lit("")).alias("audit"),
            coalesce("repaired_sha256", sha2(lit(""), 256)).alias("repaired_sha256"),
        )


def repair_conversations(
    rows: DataFrame, *, segment_turns: int = SEGMENT_TURNS
) -> RepairResult:
    """Detect faulty turns in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) and repair every conversation.

    Turns are ordered by turn number, nulls first, with ties broken by role and text. A null role or text is replaced
    with a single space, and roles are classified by their first character. Repeated rows count as duplicates, and rows
    with a null id form one conversation. Texts are compared in full regardless of length. Other columns are ignored,
    and empty input produces empty output. ``segment_turns`` limits how many turns a task holds at a time and does not
    affect the result.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be at least 1")
    distribute_package(rows.sparkSession)
    turns = rows.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(coalesce(name, lit(" ")).alias(name) for name in ("role", "text")),
    )
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > segment_turns)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        segments = _build_single_segments(turns)
    else:
        split_segments = _segment_conversations(
            filter_by_ids(turns, "conv_id", long_conv_ids), segment_turns
        )
        segments = _build_single_segments(
            exclude_by_ids(turns, "conv_id", long_conv_ids)
        ).unionByName(split_segments)
    return RepairResult(materialize(_apply_edits(segments)))


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Build one segment per short conversation, using a single shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    flagged_turns = turns.repartition("conv_id").withColumns(
        {"is_repeat": is_duplicate, "segment": lit(0).cast("long")}
    )
    boundary_states = {"entry": lit(audits.START), "exit": lit(None).cast("string")}
    return _collect_segment_turns(flagged_turns).withColumns(
        boundary_states | {"is_split": lit(False)}
    )


def _segment_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations of any length into segments, each with its entry and exit state in the optimal repair."""
    sort_keys = ["conv_id", "turn", "role", "text"]
    dedup_key = unhex(
        sha2(
            concat_ws(
                ":", isnull("conv_id"), "conv_id", length("role"), "role", "text"
            ),
            256,
        )
    )
    # Include the source partition id in the range key so that even identical rows can spread across partitions.
    sorted_turns = materialize(
        turns.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select(
            *sort_keys,
            monotonically_increasing_id().alias("place"),
            dedup_key.alias("said"),
        )
    )
    occurrences = sorted_turns.groupBy("said").agg(
        F.min("place").alias("first_place"), count("*").alias("n_times")
    )
    flagged_turns = sorted_turns.join(
        materialize(occurrences.where("n_times > 1"), like=sorted_turns), "said", "left"
    ).withColumns(
        {
            "is_repeat": col("place") > col("first_place"),
            "segment": expr(f"place div {segment_turns}"),
        }
    )
    segments = materialize(_collect_segment_turns(flagged_turns))

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(codes: pa.Array) -> pa.Array:
        return pa.array(map(audits.crossings, codes.to_pylist()), _TRANSITIONS_TYPE)

    transitions = segments.select(
        "conv_id", "segment", compute_transitions("codes").alias("crossings")
    )
    best_paths = _partition_and_sort_segments(transitions).mapInArrow(
        _find_best_path_batches, from_arrow_type(pa.struct(_PATH_SCHEMA))
    )
    return _null_safe_join(segments, best_paths, "conv_id", "segment").withColumn(
        "is_split", lit(True)
    )


def _collect_segment_turns(flagged_turns: DataFrame) -> DataFrame:
    """Collect each segment's sorted ``turns`` with their fault types, and encode them as ``codes`` for the dynamic program."""
    last_char = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), "truncated")
    )

    def encode_turn(turn: Column) -> Column:
        initial = _role_initial(turn["role"])
        role_code = when(initial.isin(*"sua"), initial).otherwise(audits.OTHER_ROLE)
        usable_code = when(turn["fault"].isNull(), role_code).when(
            turn["fault"] == "truncated", upper(role_code)
        )
        return usable_code.otherwise(audits.UNUSABLE)

    turns = sort_array(
        collect_list(struct("turn", "role", "text", "is_repeat", fault.alias("fault")))
    )
    segments = flagged_turns.groupBy("conv_id", "segment").agg(turns.alias("turns"))
    return segments.withColumn("codes", array_join(transform("turns", encode_turn), ""))


def _apply_edits(segments: DataFrame) -> DataFrame:
    """Apply the minimum-cost edits and return each segment's counts, boundary values, audit and ``repaired`` turns."""

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def find_best_edits(
        codes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                audits.best_edits,
                codes.to_pylist(),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
            ),
            _EDIT_RESULT_TYPE,
        )

    def build_repaired_turn(edited_turn: Column) -> Column:
        source_turn = get("turns", edited_turn["source"])
        role = coalesce(edited_turn["role"], source_turn["role"])
        text = coalesce(source_turn["text"], lit(""))
        return struct(
            role.alias("role"), text.alias("text"), edited_turn["edit"].alias("edit")
        )

    def count_faults(fault_type: str) -> Column:
        return size(F.filter("turns", lambda turn: turn["fault"] == fault_type)).alias(
            fault_type
        )

    invalid_transitions = F.filter(
        "turns",
        lambda turn, i: _is_invalid_transition(
            get("turns", i - 1)["role"], turn["role"]
        ),
    )
    return segments.withColumn(
        "edits", find_best_edits("codes", "entry", "exit")
    ).select(
        "conv_id",
        "segment",
        "is_split",
        array_min("turns.turn").alias("first_turn"),
        array_max("turns.turn").alias("last_turn"),
        size(array_compact(array_distinct("turns.turn"))).alias("n_numbers"),
        element_at("turns.role", 1).alias("first_role"),
        element_at("turns.role", -1).alias("last_role"),
        *map(count_faults, FAULT_TYPES),
        size(invalid_transitions).alias("illegal"),
        "edits.cost",
        "edits.audit",
        transform("edits.turns", build_repaired_turn).alias("repaired"),
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Aggregate segment statistics per conversation. SHA-256 digests cannot be merged, so segments are hashed as a stream."""
    prev_turn, prev_role = (
        lag(name).over(_segment_window()) for name in ("last_turn", "last_role")
    )
    boundary_corrections = {
        "n_numbers": col("n_numbers")
        - when(prev_turn == col("first_turn"), 1).otherwise(0),
        "illegal": col("illegal")
        + when(_is_invalid_transition(prev_role, col("first_role")), 1).otherwise(0),
    }
    sums = [F.sum(name).alias(name) for name in ("n_numbers", *_COUNT_COLUMNS)]
    turn_bounds = F.min("first_turn").alias("first_turn"), F.max("last_turn").alias(
        "last_turn"
    )
    totals = (
        segments.withColumns(boundary_corrections)
        .groupBy("conv_id")
        .agg(*turn_bounds, *sums)
    )
    transcripts = segments.select(
        "conv_id",
        "segment",
        "audit",
        _format_transcript().cast("binary").alias("transcript"),
    )
    return _null_safe_join(
        totals,
        _partition_and_sort_segments(transcripts).mapInArrow(
            _merge_segment_batches, from_arrow_type(pa.struct(_MERGED_SCHEMA))
        ),
        "conv_id",
    )


def _role_initial(role: Column) -> Column:
    return substring(role, 1, 1)


def _is_invalid_transition(role: Column, next_role: Column) -> Column:
    return ~concat(_role_initial(role), _role_initial(next_role)).isin(
        *_VALID_ROLE_PAIRS
    )


def _format_transcript() -> Column:
    return array_join(
        transform("repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )


def _segment_window() -> Window:
    return Window.partitionBy("conv_id").orderBy("segment")


def _partition_and_sort_segments(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")


def _null_safe_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal."""
    join_key = struct(*keys)
    return (
        left.withColumn("key", join_key)
        .join(right.withColumn("key", join_key).drop(*keys), "key", how)
        .drop("key")
    )


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: row["conv_id"],
    )


def _find_best_path_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def read_transitions(segment: dict) -> list[audits.SegmentTransition]:
        segment_ids.append(segment["segment"])
        return [
            audits.SegmentTransition(**transition)
            for transition in segment["crossings"]
        ]

    for conv_id, segments in _group_by_conversation(batches):
        segment_ids: list[int] = []
        boundary_states = list(
            audits.find_best_path(map(read_transitions, segments))[:-1]
        )
        yield pa.record_batch(
            [
                [conv_id] * len(segment_ids),
                segment_ids,
                [audits.START, *boundary_states],
                [*boundary_states, None],
            ],
            _PATH_SCHEMA,
        )


def _merge_segment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for conv_id, segments in _group_by_conversation(batches):
        audit_parts = []
        digest = hashlib.sha256()
        separator = b""
        for segment in segments:
            audit_parts.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        yield pa.record_batch(
            [[conv_id], ["".join(audit_parts)], [digest.hexdigest()]], _MERGED_SCHEMA
        )
