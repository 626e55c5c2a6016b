"""Task count must scale with input size, keeping task size bounded and results unchanged."""

import re

import pyarrow.parquet as pq
import pytest

from plumecast import runtime
from plumecast.domain import SITE_DAY_KEY
from plumecast.operators.features import TEST, VALIDATION, FeatureSpec, build_examples
from plumecast.operators.revisions import upsert_with_origin
from plumecast.sources.tables import read_table
from tests.support import assert_same_table

# Maps each job to its input table.
JOBS = {
    "training_frame_no2": "daily_history",
    "seasonal_decompose": "daily_history",
    "training_frame_o3": "daily_history",
    "exp_moving_average": "daily_history",
    "concentration_percentiles": "hourly_readings",
    "pooled_window_mean": "hourly_readings",
    "block_mean": "hourly_readings",
    "site_daily_mean": "hourly_readings",
    "station_daily_mean": "hourly_readings",
}
APPROX_PERCENTILE_COLUMNS = ("p50", "p95", "p99")


@pytest.fixture
def treat_as_large(spark, monkeypatch):
    def patch_task_bytes(df):
        n_tasks = spark.sparkContext.defaultParallelism + 9
        monkeypatch.setattr(
            runtime, "TASK_BYTES", runtime._get_input_bytes(df) / (n_tasks - 0.5)
        )
        return n_tasks

    return patch_task_bytes


def test_cached_holdout_examples_preserve_partition_count(
    spark, small_dir, treat_as_large
):
    history_df = read_table(spark, small_dir, "daily_history")
    n_tasks = treat_as_large(history_df)
    with runtime.cached(
        build_examples(history_df, [FeatureSpec("O3")], [VALIDATION, TEST])
    ) as examples_df:
        assert examples_df.rdd.getNumPartitions() == n_tasks


def test_large_history_is_repartitioned_before_upsert(
    spark, small_dir, treat_as_large, capsys
):
    history_df = read_table(spark, small_dir, "daily_history")
    stored_df = history_df.where("day(obs_date) < 20")
    incoming_df = history_df.where("day(obs_date) > 10")
    expected = upsert_with_origin(stored_df, incoming_df, SITE_DAY_KEY).toArrow()
    n_tasks = treat_as_large(stored_df.union(incoming_df))
    actual_df = upsert_with_origin(stored_df, incoming_df, SITE_DAY_KEY)
    actual_df.explain()
    _, first_stage = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert (
        f", {n_tasks}), REPARTITION_BY_NUM" in first_stage
        and "Aggregate" not in first_stage
    )
    assert_same_table(actual_df, expected)
