"""Streaming jobs match their batch results for shuffled, multi-batch input, including after a crash and restart."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumecast.plans import (
    archive_sql,
    feeds_sql,
    forecasting_sql,
    monitoring_sql,
    readings_sql,
    streams,
    streams_sql,
)
from plumecast.plans.streams import Pace
from plumecast.sources import layouts
from plumecast.sources.snapshots import Snapshot
from plumecast.sources.stored_table import StoredTable
from plumecast.sources.tables import SCHEMAS, get_table_path
from tests.support import assert_same_table, run_sql, collect_sorted_tuples, write_table

CASES = [
    (streams.stream_weather_upsert, ["feed_weather"], streams_sql.CURRENT_WEATHER),
    (streams.stream_latest_status, ["feed_pollution"], streams_sql.LATEST_STATUS),
    (streams.stream_window_mean, ["hourly_readings"], readings_sql.POOLED_WINDOW_MEAN),
    (streams.stream_closed_day_mean, ["hourly_readings"], streams_sql.CLOSED_DAY_MEAN),
    (
        streams.stream_archive_daily_mean,
        ["station_files"],
        archive_sql.ARCHIVE_STATION_DAYS,
    ),
    (
        streams.stream_measurement_ingest,
        ["measurement_responses"],
        streams_sql.LATEST_READINGS,
    ),
    (
        streams.stream_monitor_accuracy,
        ["feed_pollution"],
        monitoring_sql.ACCURACY_BY_DAY,
    ),
    (
        streams.stream_forecast_refresh,
        ["feed_weather", "feed_pollution"],
        forecasting_sql.LIVE_FORECASTS,
    ),
]


def copy_tables(source_dir, folder, table_names):
    for name in table_names:
        write_table(folder, name, pq.read_table(get_table_path(source_dir, name)))


@pytest.mark.parametrize(
    ("job", "streamed", "sql"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_result_is_unaffected_by_input_order_batching_and_restart(
    spark, odd_dir, tmp_path, monkeypatch, job, streamed, sql
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    copy_tables(odd_dir, data_dir, set(SCHEMAS) - set(streamed))

    def write_input_batch(batch_index):
        for name in streamed:
            rows = pq.read_table(get_table_path(odd_dir, name))
            shuffled_indices = np.random.default_rng(0).permutation(len(rows))
            write_table(
                data_dir,
                name,
                rows.take(shuffled_indices[batch_index::3]),
                f"part{batch_index}",
            )

    def crash_in_second_batch(
        snapshot, content, original_publish=Snapshot.publish_next
    ):
        original_publish(snapshot, content)
        if snapshot.number == 1:
            raise InterruptedError

    write_input_batch(0)
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Snapshot, "publish_next", crash_in_second_batch)
        job(spark, str(data_dir), output_dir, pace=Pace(files_per_batch=1))
    write_input_batch(2)
    assert_same_table(
        job(spark, str(data_dir), output_dir, pace=Pace(files_per_batch=1)),
        run_sql(sql, odd_dir),
    )


def test_corrections_update_and_delete_forecasts_up_to_a_year_later(
    spark, small_dir, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    copy_tables(
        small_dir, data_dir, ["feed_weather", "feed_pollution", "published_models"]
    )
    before_df = streams.stream_forecast_refresh(spark, str(data_dir), output_dir)
    corrections = [
        (10**9 + 2 * site + index, site, *values)
        for (site,) in set(collect_sorted_tuples(before_df, "site_id"))
        for index, values in enumerate(
            [(date(2024, 8, 20), None, None), (date(2024, 9, 15), 300.0, 300.0)]
        )
    ]
    write_table(data_dir, "feed_pollution", corrections, "corrections")
    after_df = streams.stream_forecast_refresh(spark, str(data_dir), output_dir)
    assert (
        after_df.count() < before_df.count()
        and not after_df.exceptAll(before_df).isEmpty()
    )
    assert_same_table(after_df, run_sql(forecasting_sql.LIVE_FORECASTS, str(data_dir)))


def test_correction_rescores_only_its_cluster_and_null_removes_its_pair(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    day = date(2025, 9, 2)
    forecasts = [(site, "NO2", date(2025, 9, 1), day, 30.0) for site in range(100)]
    write_table(
        data_dir,
        "forecast_history",
        [*forecasts, (7, "O3", date(2025, 9, 1), day, 30.0)],
    )
    write_table(
        data_dir,
        "feed_pollution",
        [(site, site, day, 30.0, 10.0) for site in range(100)],
    )
    before_df = streams.stream_monitor_accuracy(spark, str(data_dir), str(output_dir))
    assert collect_sorted_tuples(before_df) == [
        ("NO2", 1, day, 100, 0.0, 0.0),
        ("O3", 1, day, 1, 20.0, 100.0),
    ]

    write_table(data_dir, "feed_pollution", [(100, 7, day, 10.0, None)], "correction")
    assert collect_sorted_tuples(
        streams.stream_monitor_accuracy(spark, str(data_dir), str(output_dir))
    ) == [("NO2", 1, day, 100, 2.0, 1.0)]
    (second_commit_file,) = output_dir.glob(
        "streams/accuracy/by_cluster/data/00000002-*/*/*.parquet"
    )
    assert sorted(pq.ParquetFile(second_commit_file).read()["n_pairs"].to_pylist()) == [
        0,
        1,
    ]


def test_arbitrarily_late_correction_updates_its_day_in_the_state_store(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    noon = datetime(2020, 1, 1, 12)
    later = datetime(2025, 1, 1)
    initial_rows = [(site, site, "A", "O3", noon, noon, 10.0) for site in range(50)]
    initial_rows += [
        (50, 7, "B", "O3", noon, noon, 20.0),
        (51, 7, "A", "O3", later, later, 5.0),
    ]
    write_table(data_dir, "hourly_readings", initial_rows)
    streams.stream_window_mean(spark, str(data_dir), str(output_dir))

    write_table(
        data_dir,
        "hourly_readings",
        [(52, 7, "A", "O3", noon, later, 40.0), initial_rows[7]],
        "correction",
    )
    means_df = streams.stream_window_mean(spark, str(data_dir), str(output_dir))
    assert collect_sorted_tuples(
        means_df.where("site_id = 7"), "n_values", "mean_value"
    ) == [(1, 5.0), (2, 30.0)]
    job_dir = output_dir / "streams" / "open_days"
    assert {entry.name for entry in job_dir.iterdir()} == {
        "checkpoint",
        "by_station",
        "means",
    }
    assert [
        pq.read_metadata(file).num_rows
        for file in job_dir.glob("*/data/00000002-*/*/*.parquet")
    ] == [1, 1]


def test_rejected_responses_are_deduplicated_across_batches(spark, odd_dir, tmp_path):
    for batch_name in ("first", "again"):
        responses = pq.read_table(get_table_path(odd_dir, "measurement_responses"))
        write_table(tmp_path, "measurement_responses", responses, batch_name)
    streams.stream_measurement_ingest(
        spark, str(tmp_path), str(tmp_path), pace=Pace(files_per_batch=1)
    )
    rejected_table = StoredTable(
        spark,
        f"{tmp_path}/streams/measurements/rejected_responses",
        layouts.REJECTED_RESPONSES,
    )
    assert_same_table(
        rejected_table.read(), run_sql(feeds_sql.MEASUREMENT_RESPONSE_PROBLEMS, odd_dir)
    )
