"""Tests for rerunning batch jobs in the same output directory after a completed or interrupted run."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from plumecast.plans import (
    archive,
    archive_sql,
    feeds,
    forecasting,
    forecasting_sql,
    tracking,
    tracking_sql,
)
from plumecast.sources import layouts
from plumecast.sources.exports import read_parquet
from plumecast.sources.model_store import ModelStore, read_published_models
from plumecast.sources.run_log import Run, RunLog
from plumecast.sources.snapshots import Snapshot
from plumecast.sources.stored_table import StoredTable
from plumecast.sources.tables import read_table
from tests.support import assert_same_table, run_sql, collect_sorted_tuples, write_table

RECEIVED_AT = datetime(2025, 9, 24)


def test_daily_refresh_recovers_from_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_publish = Snapshot.publish_next

    def fail_on_pollution_publish(snapshot, content):
        if snapshot.path.endswith("pollution"):
            raise InterruptedError
        original_publish(snapshot, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "publish_next", fail_on_pollution_publish)
        forecasting.daily_forecast_refresh(spark, odd_dir, str(tmp_path))
    expected = run_sql(forecasting_sql.DAILY_FORECAST_REFRESH, odd_dir)
    for _ in range(2):
        assert_same_table(
            forecasting.daily_forecast_refresh(spark, odd_dir, str(tmp_path)), expected
        )
    assert {(1, "NO2"), (3, "O3")} <= set(
        collect_sorted_tuples(
            read_parquet(spark, f"{tmp_path}/reports/sites_without_forecast")
        )
    )


def test_backfill_is_idempotent(spark, small_dir, tmp_path):
    added_df = forecasting.backfill_forecast_issues(spark, small_dir, str(tmp_path))
    assert forecasting.backfill_forecast_issues(
        spark, small_dir, str(tmp_path)
    ).isEmpty()
    stored_df = StoredTable(spark, f"{tmp_path}/forecasts", layouts.FORECASTS).read()
    assert_same_table(
        stored_df,
        read_table(spark, small_dir, "forecast_history").unionByName(added_df),
    )


def test_empty_store_ingests_successive_landing_batches(spark, tmp_path):
    bodies = [
        "datetime,temp\n2024-09-24,1\n2025-09-24,2",
        "temp,datetime\n,2025-09-24\n3,2025-09-25",
    ]
    for batch_no, body in enumerate(bodies):
        write_table(
            tmp_path / f"landing{batch_no}",
            "weather_responses",
            [(batch_no, 1, RECEIVED_AT, 200, body)],
        )
        stored_df = feeds.refresh_weather_store(
            spark, str(tmp_path / f"landing{batch_no}"), str(tmp_path / "out")
        )
    expected = [
        (date(2024, 9, 24), 1.0),
        (date(2025, 9, 24), None),
        (date(2025, 9, 25), 3.0),
    ]
    assert collect_sorted_tuples(stored_df, "obs_date", "temp_c") == expected


def test_repeated_archive_merge_changes_only_origin_column(spark, odd_dir, tmp_path):
    first_df, second_df = (
        archive.merge_archive_into_history(spark, odd_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_table(second_df, first_df.replace("added", "replaced", "origin"))


def test_reingest_overwrites_all_outputs(spark, odd_dir, tmp_path):
    archive.ingest_archive(spark, odd_dir, str(tmp_path))
    combined_df = archive.ingest_archive(
        spark, odd_dir, str(tmp_path), pollutants=["O3"]
    )
    assert "no2" not in combined_df.columns
    expected = run_sql(
        f"FROM ({archive_sql.ARCHIVE_STATION_DAYS}) WHERE pollutant = 'O3'", odd_dir
    )
    assert_same_table(read_parquet(spark, f"{tmp_path}/by_station"), expected)


def test_run_log_append_preserves_earlier_runs_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    run_log = RunLog(spark, f"{tmp_path}/runs")
    run_log.record([Run("earlier", RECEIVED_AT, {"layers": [4, 2]}, {"rmse": 1.5})])
    for _ in range(2):
        metrics_df = tracking.run_log_append(spark, odd_dir, str(tmp_path))
    assert_same_table(
        metrics_df.where("run_name IS DISTINCT FROM 'earlier'"),
        run_sql(tracking_sql.RUN_METRICS, odd_dir),
    )
    assert collect_sorted_tuples(
        metrics_df.where("run_name = 'earlier'"), "metric", "metric_value"
    ) == [("rmse", 1.5)]
    assert (
        run_log.runs().where("size(params) = 4 AND params.layers LIKE '[%]'").count()
        > 0
    )


def test_model_store_loads_latest_model_saved_under_name(spark, small_dir, tmp_path):
    store, (network, linear) = ModelStore(spark, str(tmp_path)), read_published_models(
        spark, small_dir
    )
    store.save("served", linear)
    store.save("served", network)
    loaded = store.load("served")
    assert replace(loaded, estimator=None, scalers=None) == replace(
        network, estimator=None, scalers=None
    )
    x = np.random.default_rng(0).normal(size=(5, 103))
    assert np.array_equal(
        loaded.scalers.forecast(loaded.estimator, x),
        network.scalers.forecast(network.estimator, x),
    )
    with pytest.raises(KeyError, match="other"):
        store.load("other")
