"""Tests for daily aggregates, coverage and percentiles of hourly readings."""

from datetime import date, datetime, timedelta

import numpy as np

from plumecast.operators import readings
from tests.support import table, collect_sorted_tuples

MIDNIGHT = datetime(2025, 3, 30)


def feed(spark, *records):
    """Build hourly readings from ``(station, hours after midnight, concentration)`` tuples, given in arrival order."""
    rows = [
        (
            sequence_no,
            1,
            station,
            "NO2",
            None if hours is None else MIDNIGHT + timedelta(hours=hours),
            MIDNIGHT,
            value,
        )
        for sequence_no, (station, hours, value) in enumerate(records)
    ]
    return table(spark, "hourly_readings", *rows)


def test_training_mean_weights_stations_equally_and_serving_mean_weights_readings_equally(
    spark,
):
    deduplicated_df = readings.deduplicate_readings(
        feed(spark, ("A", 1, 10.0), ("A", 2, 10.0), ("A", 3, 10.0), ("B", 1, 30.0))
    )
    assert collect_sorted_tuples(
        readings.compute_site_daily_means(
            readings.compute_station_daily_means(deduplicated_df)
        ),
        "mean_value",
    ) == [(20.0,)]
    assert collect_sorted_tuples(
        readings.compute_service_day_means(deduplicated_df), "mean_value"
    ) == [(15.0,)]
    assert collect_sorted_tuples(
        readings.compare_daily_mean_definitions(deduplicated_df), "n_days", "mean_gap"
    ) == [(1, -5.0)]


def test_correction_can_null_out_a_reading(spark):
    deduplicated_df = readings.deduplicate_readings(
        feed(spark, ("A", 1, 10.0), ("A", 1, np.nan), ("A", None, 5.0))
    )
    assert collect_sorted_tuples(
        readings.compute_station_daily_means(deduplicated_df), "n_values", "mean_value"
    ) == [(0, None)]


def test_block_extends_into_next_day_after_short_day(spark):
    deduplicated_df = readings.deduplicate_readings(
        feed(spark, *[("A", hour, 24.0 * (hour >= 24)) for hour in range(1, 48)])
    )
    first_day = date(2025, 3, 30)
    second_day = date(2025, 3, 31)
    blocks = collect_sorted_tuples(
        readings.compute_block_means(deduplicated_df),
        "block_no",
        "obs_date",
        "n_rows",
        "mean_value",
    )
    assert blocks == [(0, first_day, 24, 1.0), (1, second_day, 23, 24.0)]
    assert collect_sorted_tuples(
        readings.compute_station_daily_means(deduplicated_df), "obs_date", "mean_value"
    ) == [(first_day, 0.0), (second_day, 24.0)]


def test_outages_include_leading_and_trailing_gaps(spark):
    stations_df = table(spark, "stations", ("A", 1))
    hourly_df = feed(
        spark,
        ("unlisted", 0.5, 1.0),
        ("A", 4, 1.0),
        ("A", 4.5, 1.0),
        ("A", 7, 1.0),
        ("A", 9, None),
    )
    columns = ["pollutant", "n_hours", "n_covered", "coverage", "longest_outage"]
    assert collect_sorted_tuples(
        readings.compute_coverage(hourly_df, stations_df), *columns
    ) == [("NO2", 10, 2, 0.2, 4), ("O3", 10, 0, 0.0, 10)]
    null_time_coverage_df = readings.compute_coverage(
        feed(spark, ("A", None, 1.0)), stations_df
    )
    assert collect_sorted_tuples(null_time_coverage_df, *columns) == [
        ("NO2", 0, 0, None, 0),
        ("O3", 0, 0, None, 0),
    ]


def test_percentiles_are_observed_values_within_rank_tolerance(spark):
    values = np.random.default_rng(0).lognormal(size=20_000)
    hourly_df = feed(
        spark,
        *[
            ("A", hour, value)
            for hour, value in enumerate([*values.tolist(), None, np.nan])
        ],
    )
    (summary,) = readings.summarize_distribution(
        readings.deduplicate_readings(hourly_df).repartition(16)
    ).collect()
    values.sort()
    assert (summary.n_values, summary.min_value, summary.max_value) == (
        len(values),
        values[0],
        values[-1],
    )
    for name, quantile in readings.QUANTILES.items():
        (rank,) = np.flatnonzero(values == summary[name]) + 1
        assert abs(rank - quantile * len(values)) <= 0.001 * len(values)
