"""Tests for stored tables: upserts, partition rewrites and failure recovery."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from plumecast.sources import stored_table
from plumecast.sources.snapshots import Snapshot
from plumecast.sources.stored_table import TableLayout, StoredTable
from tests.support import table, collect_sorted_tuples

LAYOUT = TableLayout(
    "obs_date date, version int, value double", ("obs_date",), "obs_date", period_days=7
)
JANUARY = date(2024, 1, 1)
JUNE = date(2024, 6, 1)
JULY = date(2024, 7, 1)
START = [(JANUARY, 2, 1.0), (JUNE, 2, 2.0)]


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, LAYOUT.schema, *values)


@pytest.fixture
def store(spark, tmp_path, rows):
    store = StoredTable(spark, str(tmp_path / "store"), LAYOUT)
    assert store.read().count() == 0
    store.upsert(rows(*START))
    return store


def test_upsert_replaces_whole_rows_and_is_idempotent(store, rows):
    for _ in range(2):
        store.upsert(rows((JUNE, 1, None), (JULY, 1, 3.0)))
        assert collect_sorted_tuples(store.read()) == [
            (JANUARY, 2, 1.0),
            (JUNE, 1, None),
            (JULY, 1, 3.0),
        ]


def test_newest_by_keeps_highest_version_regardless_of_arrival_order(store, rows):
    store = replace(store, layout=replace(LAYOUT, newest_by=("version",)))
    store.upsert(rows((JANUARY, 1, 9.0), (JUNE, 3, None), (JUNE, 3, None)))
    assert collect_sorted_tuples(store.read()) == [(JANUARY, 2, 1.0), (JUNE, 3, None)]


def test_only_affected_partitions_are_rewritten_and_earlier_reads_stay_valid(
    store, rows
):
    earlier_df = store.read()
    january_files = store.read_days([JANUARY]).inputFiles()
    store.rewrite(rows((JUNE,)), lambda _: rows((JUNE, 3, 5.0)))
    assert store.read_days([JANUARY]).inputFiles() == january_files
    assert collect_sorted_tuples(earlier_df) == START
    assert [path.rpartition("=")[2] for path in store.superseded_folders()] == [
        "2024-05-30"
    ]


def test_rewrite_can_empty_a_partition(store):
    store.rewrite(
        LAYOUT.periods_of_days([JUNE]), lambda stored_df: stored_df.where("value < 0")
    )
    assert collect_sorted_tuples(store.read()) == START[:1]


def test_failed_write_leaves_table_unchanged(store, rows):
    failing_df = (
        rows((JUNE, 3, 5.0))
        .repartition(1)
        .withColumn("value", raise_error("lost").cast("double"))
    )
    with pytest.raises(Exception, match="lost"):
        store.upsert(failing_df)
    assert collect_sorted_tuples(store.read()) == START


def test_interruption_before_commit_leaves_table_unchanged_and_can_be_retried(
    store, rows, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "publish_next", raise_interrupted)
        store.upsert(rows((JUNE, 3, 5.0)))
    assert collect_sorted_tuples(store.read()) == START
    store.upsert(rows((JUNE, 3, 5.0)))
    assert collect_sorted_tuples(store.read()) == [START[0], (JUNE, 3, 5.0)]


def test_concurrent_write_conflict_rejects_later_commit(store, rows):
    def upsert_during_rewrite(stored_df):
        store.upsert(rows((JUNE, 4, 4.0)))
        return stored_df

    with pytest.raises(FileExistsError):
        store.rewrite(rows((JUNE,)), upsert_during_rewrite)
    assert collect_sorted_tuples(store.read()) == [START[0], (JUNE, 4, 4.0)]


def test_rewrite_rejects_rows_outside_target_partitions(store, rows):
    with pytest.raises(ValueError, match="outside"):
        store.rewrite(rows((JUNE,)), lambda _: rows((date(2024, 1, 2), 1, 1.0)))
    assert collect_sorted_tuples(store.read()) == START


def test_seed_is_ignored_after_first_update(spark, tmp_path, rows):
    store = StoredTable(spark, str(tmp_path), LAYOUT, seed=rows(*START))
    assert collect_sorted_tuples(store.read_days([JUNE])) == START[1:]
    store.upsert(rows((JUNE, 3, 5.0)))
    reopened_store = StoredTable(
        spark, str(tmp_path), LAYOUT, seed=rows((JULY, 1, 1.0))
    )
    assert collect_sorted_tuples(reopened_store.read()) == [START[0], (JUNE, 3, 5.0)]


def test_table_without_keys_appends_every_batch_by_partition(spark, tmp_path, rows):
    append_only_store = StoredTable(spark, str(tmp_path), replace(LAYOUT, keys=()))
    append_only_store.upsert(rows(*START))
    append_only_store.upsert(rows(START[1]))
    assert (
        collect_sorted_tuples(append_only_store.read_days([JUNE, JULY]))
        == [START[1]] * 2
    )


def test_small_upserts_do_not_read_or_rewrite_large_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_MAX_LAYERS", 3)
    layout = TableLayout(
        "site_id long, value double", ("site_id",), clustered_by=("site_id",)
    )
    store = StoredTable(spark, str(tmp_path), layout)
    store.upsert(
        spark.range(20_000).selectExpr("id AS site_id", "sqrt(id) AS value").coalesce(1)
    )
    base_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}

    # Temporarily corrupt the base layer so that any upsert that reads it fails.
    for file, content in base_files.items():
        file.write_bytes(bytes(len(content)))
    store.upsert(
        table(spark, layout.schema, (1, -1.0)),
        withdrawn=table(spark, layout.schema, (1,), (2,)),
    )
    for value in (5.0, 6.0, 7.0):
        store.upsert(table(spark, layout.schema, (3, value)))
    for file, content in base_files.items():
        file.write_bytes(content)

    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 20_010
    )
    assert [
        len(layers) for layers in Snapshot.latest(spark, str(tmp_path)).content.values()
    ] == [3]
    matching_df = store.read_matching(spark.range(5).toDF("site_id"))
    assert collect_sorted_tuples(matching_df) == [
        (0, 0.0),
        (1, -1.0),
        (3, 7.0),
        (4, 2.0),
    ]
    assert "In(_cluster" in matching_df._jdf.queryExecution().executedPlan().toString()


def find_shuffled_scan_paths(rows):
    """Return the directory prefixes of Parquet scans that feed a shuffle, excluding scans first filtered by a semi-join."""

    def walk_plan(node, is_shuffled):
        is_shuffled = (
            is_shuffled or node.nodeName() == "Exchange"
        ) and "LeftSemi" not in node.simpleString(99)
        if node.nodeName().startswith("Scan parquet") and is_shuffled:
            yield from node.relation().inputFiles()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i), is_shuffled)

    plan = rows._jdf.queryExecution().executedPlan().initialPlan()
    return {file.partition("/data/")[2][:8] for file in walk_plan(plan, False)}


@pytest.mark.parametrize("newest_by", [(), ("version",)])
def test_merge_on_read_does_not_shuffle_base_layer(
    spark, tmp_path, monkeypatch, newest_by
):
    layout = TableLayout(
        "site_id long, version int, value double", ("site_id",), newest_by=newest_by
    )
    store = StoredTable(spark, str(tmp_path), layout)
    store.upsert(
        spark.range(1000).selectExpr(
            "nullif(id, 0) AS site_id", "2 AS version", "0d AS value"
        )
    )
    store.upsert(table(spark, layout.schema, (None, 3, 1.0), (1, 1, 1.0), (-1, 1, 1.0)))
    store.upsert(
        table(spark, layout.schema, (-1, 2, 2.0)),
        withdrawn=store.read().where("site_id = 2"),
    )

    late_row = (1, 2, 0.0) if newest_by else (1, 1, 1.0)
    expected = [
        (None, 3, 1.0),
        (-1, 2, 2.0),
        late_row,
        *((site_id, 2, 0.0) for site_id in range(3, 1000)),
    ]
    assert collect_sorted_tuples(store.read()) == expected
    assert find_shuffled_scan_paths(store.read()) == {"00000002", "00000003"}

    monkeypatch.setattr(stored_table, "_MAX_BROADCAST_KEYS", 4)
    assert collect_sorted_tuples(store.read()) == expected
    assert (
        "Broadcast" not in store.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_writer_cleans_up_only_its_own_superseded_layers(store, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "_MAX_LAYERS", 2)
    second_writer = replace(store, keep_versions=1)
    for version in range(3, 7):
        second_writer.upsert(rows((JUNE, version, 5.0)))
    assert collect_sorted_tuples(store.read()) == [START[0], (JUNE, 6, 5.0)]
    (first_writer_folder,) = store.superseded_folders()
    assert "/data/00000001-" in first_writer_folder


def test_latest_snapshot_is_found_at_any_version(spark, tmp_path):
    for version in range(20):
        snapshot = Snapshot.latest(spark, str(tmp_path))
        assert (snapshot.number, snapshot.content.get("number", 0)) == (
            version,
            version,
        )
        snapshot.publish_next({"number": version + 1})
