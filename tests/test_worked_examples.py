"""Tests on small inputs with hand-computed results, covering both sides of every boundary."""

from datetime import date, datetime, timedelta
from math import nan, sqrt

import pytest

from plumecast.domain import MEASUREMENT_COLUMNS
from plumecast.operators import accuracy, combine, readings
from plumecast.plans import (
    dashboard,
    exploration,
    features,
    feeds,
    monitoring,
    tracking,
)
from plumecast.plans.readings import station_agreement
from plumecast.sources.tables import POLLUTION_FIELDS, SCHEMAS, WEATHER_FIELDS
from tests.support import table, collect_sorted_tuples, write_table


def september_date(day: int, year: int = 2025) -> date:
    return date(year, 9, day)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes the given input tables, leaves the rest empty, and returns (spark, data_dir)."""

    def write_tables(**rows_by_table):
        for name in SCHEMAS:
            write_table(tmp_path, name, rows_by_table.get(name, []))
        return spark, str(tmp_path)

    return write_tables


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def issued(tables):
    observations = [
        (1, 1, september_date(11), 99.0),
        (2, 1, september_date(11), 30.0, 0.0),
        (3, 1, september_date(12), 40.0),
        (4, 1, september_date(13), nan),
    ]
    forecasts = [
        (1, "NO2", september_date(10), september_date(11), 10.0),
        (1, "NO2", september_date(11), september_date(12), 40.0),
        (1, "NO2", september_date(9), september_date(12), 80.0),
        (1, "NO2", september_date(10), september_date(12), nan),
        (1, "NO2", september_date(12), september_date(13), 5.0),
        (1, "NO2", september_date(8), september_date(12), 5.0),
        (1, "NO2", september_date(12), september_date(12), 5.0),
        (1, "O3", september_date(10), september_date(11), 0.0),
        (1, "PM10", september_date(10), september_date(11), 5.0),
    ]
    return tables(feed_pollution=observations, forecast_history=forecasts)


def test_accuracy_per_horizon_and_unweighted_mean(issued):
    assert collect_sorted_tuples(monitoring.monitor_accuracy(*issued)) == approx_rows(
        (1, "NO2", 1, 2, sqrt(200), 50.0),
        (1, "NO2", 3, 1, 40.0, 200 / 3),
        (1, "O3", 1, 1, 0.0, 0.0),
    )
    assert collect_sorted_tuples(monitoring.monitor_totals(*issued)) == approx_rows(
        (1, "NO2", 2, (sqrt(200) + 40) / 2, (50 + 200 / 3) / 2), (1, "O3", 1, 0.0, 0.0)
    )


def test_forecasts_by_horizon_are_joined_to_corrected_observations(issued):
    assert collect_sorted_tuples(
        monitoring.forecasts_at_horizon(*issued, horizon=3)
    ) == [(1, "NO2", september_date(9), september_date(12), 80.0, 3)]
    assert collect_sorted_tuples(
        monitoring.forecasts_vs_actuals(*issued).drop("site_id")
    ) == [
        ("NO2", september_date(11), 30.0, 10.0, None, None, -20.0, None, None),
        ("NO2", september_date(12), 40.0, 40.0, None, 80.0, 0.0, None, 40.0),
        ("NO2", september_date(13), None, 5.0, None, None, None, None, None),
        ("O3", september_date(11), 0.0, 0.0, None, None, 0.0, None, None),
    ]


def test_bands_begin_at_the_limit_and_at_twice_the_limit(issued):
    assert collect_sorted_tuples(monitoring.forecast_band_agreement(*issued)) == [
        ("NO2", 1, "low", "low", 1, 1.0),
        ("NO2", 1, "middle", "middle", 1, 1.0),
        ("NO2", 3, "middle", "high", 1, 1.0),
        ("O3", 1, "low", "low", 1, 1.0),
    ]


def test_timeline_has_eight_observed_days_and_only_forecasts_issued_on_as_of_date(
    issued,
):
    timeline_df = dashboard.forecast_timeline(*issued, as_of=september_date(12)).where(
        "pollutant = 'NO2'"
    )
    assert collect_sorted_tuples(timeline_df.drop("site_id", "pollutant")) == [
        *((september_date(day), "observed", None, None) for day in range(5, 11)),
        (september_date(11), "observed", 30.0, "low"),
        (september_date(12), "observed", 40.0, "middle"),
        (september_date(13), "forecast", 5.0, "low"),
        *((september_date(day), "forecast", None, None) for day in (14, 15)),
    ]


def test_overall_metrics_include_pooled_rmse_and_mean_per_horizon_rmse(spark):
    schema = (
        "site_id int, pollutant string, horizon int, actual double, predicted double"
    )
    pairs_df = table(
        spark,
        schema,
        (1, "O3", 1, 0, 1),
        (2, "O3", 1, 0, -1),
        (1, "O3", 2, 7, 14),
        (2, "O3", 2, 14, 7),
    )
    assert collect_sorted_tuples(
        accuracy.compute_overall_metrics(pairs_df)
    ) == approx_rows(("O3", 2, 2, 5.0, 4.0, 4 / 3))


def test_baseline_requires_seven_consecutive_days(spark):
    rows = [
        (1, "O3", september_date(day), float(day)) for day in (*range(1, 9), 10, 11)
    ]
    daily_df = table(
        spark,
        "site_id int, pollutant string, obs_date date, concentration double",
        *rows,
    )
    pairs_df = (
        accuracy.build_baseline_pairs(daily_df).dropna().drop("site_id", "pollutant")
    )
    assert collect_sorted_tuples(pairs_df) == [
        (september_date(7), 1, 8, 4),
        (september_date(7), 3, 10, 4),
        (september_date(8), 2, 10, 5),
        (september_date(8), 3, 11, 5),
    ]


def test_fetch_ranges_for_initial_incremental_and_up_to_date_feeds(tables):
    stored_rows = [
        (1, 2, september_date(22)),
        (2, 2, september_date(26, 2024)),
        (1, 3, september_date(24)),
        (2, 3, september_date(27, 2024)),
    ]
    responses = [
        (1, 2, "B", "NO2", september_date(23), None, 200),
        (2, 2, "B", "NO2", september_date(24), None, 500),
    ]
    stations = [("A", 1), ("B", 2), ("C", 3), ("D", 3)]
    job_args = tables(
        stations=stations,
        feed_weather=stored_rows,
        feed_pollution=stored_rows,
        measurement_responses=responses,
    )
    assert collect_sorted_tuples(feeds.fetch_ranges(*job_args)) == [
        (
            1,
            "last_year_pollution",
            None,
            september_date(17, 2024),
            september_date(27, 2024),
        ),
        (
            1,
            "last_year_weather",
            None,
            september_date(16, 2024),
            september_date(27, 2024),
        ),
        (1, "pollution", None, september_date(17), september_date(24)),
        (1, "weather", None, september_date(17), september_date(24)),
        (
            2,
            "last_year_pollution",
            september_date(26, 2024),
            september_date(26, 2024),
            september_date(27, 2024),
        ),
        (
            2,
            "last_year_weather",
            september_date(26, 2024),
            september_date(26, 2024),
            september_date(27, 2024),
        ),
        (2, "pollution", september_date(22), september_date(23), september_date(24)),
        (2, "weather", september_date(22), september_date(23), september_date(24)),
        (3, "last_year_pollution", september_date(27, 2024), None, None),
        (
            3,
            "last_year_weather",
            september_date(27, 2024),
            september_date(27, 2024),
            september_date(27, 2024),
        ),
        (3, "pollution", september_date(24), None, None),
        (3, "weather", september_date(24), None, None),
    ]
    requests_df = feeds.request_grid(*job_args).where(
        "site_id > 1 AND pollutant = 'NO2'"
    )
    assert collect_sorted_tuples(
        requests_df, "station_code", "window_start", "window_end", "answered"
    ) == [
        ("B", datetime(2024, 9, 25, 9), datetime(2024, 9, 26, 9), False),
        ("B", datetime(2024, 9, 26, 9), datetime(2024, 9, 27, 9), False),
        ("B", datetime(2025, 9, 22, 9), datetime(2025, 9, 23, 9), True),
        ("B", datetime(2025, 9, 23, 9), datetime(2025, 9, 24, 9), False),
    ]


def test_ingested_readings_overwrite_the_entire_stored_day(tables):
    def make_response(response_id, *entries):
        data = ", ".join(
            f'{{"timestamp_measured": "2025-09-{time}", "value": {value}}}'
            for time, value in entries
        )
        return (
            response_id,
            1,
            "A",
            "NO2",
            september_date(24),
            None,
            200,
            f'{{"data": [{data}]}}',
        )

    first_response = make_response(
        1,
        ("23T08:59:59Z", 900),
        ("23T09:00:00Z", 10),
        ("24T08:00:00Z", 900),
        ("24T09:00:00Z", 900),
    )
    stored_rows = [
        (1, 1, september_date(23), 1.0, 2.0),
        (2, 1, september_date(24), 3.0, 4.0),
    ]
    job_args = tables(
        feed_pollution=stored_rows,
        measurement_responses=[
            first_response,
            make_response(2, ("24T10:00:00+02:00", 30)),
        ],
    )
    assert collect_sorted_tuples(feeds.refresh_pollution_store(*job_args)) == [
        (1, september_date(23), 1.0, 2.0),
        (1, september_date(24), 20.0, None),
    ]


def test_reading_received_exactly_at_cutoff_is_late(spark):
    measured_at = datetime(2025, 7, 1, 8)
    cutoff = datetime(2025, 7, 2, 9)
    rows = [
        (1, 1, "A", "O3", measured_at, cutoff - timedelta(seconds=1), 10.0),
        *[(2, 1, "A", "O3", measured_at, cutoff, 99.0)] * 2,
        (3, 1, "A", "O3", datetime(2025, 7, 1, 9), cutoff, 20.0),
    ]
    station_days_df = readings.collect_arrivals_by_station_day(
        table(spark, "hourly_readings", *rows), "received_at"
    )
    columns = ["site_id", "pollutant", "obs_date", "n_values", "mean_value", "n_late"]
    means_df = readings.compute_finalized_arrival_means(station_days_df).select(columns)
    assert collect_sorted_tuples(means_df) == [
        (1, "O3", date(2025, 7, 1), 1, 10.0, 1),
        (1, "O3", date(2025, 7, 2), 1, 20.0, 0),
    ]


def test_station_is_compared_with_unweighted_mean_of_its_peers(tables):
    values_by_station = {
        (1, "A"): [10, 20, 30],
        (1, "B"): [20, 10, nan],
        (1, "C"): [6, 6],
        (2, "D"): [5],
    }
    values_by_station |= {(3, "E"): [1e20, 1e20], (3, "F"): [1, 3]}
    rows = [
        (site, code, "O3", datetime(2025, 7, day), datetime(2025, 7, 9), float(value))
        for (site, code), station_values in values_by_station.items()
        for day, value in enumerate(station_values, start=1)
    ]
    agreement_df = station_agreement(
        *tables(
            hourly_readings=[(reading_id, *row) for reading_id, row in enumerate(rows)]
        )
    )
    assert collect_sorted_tuples(
        agreement_df.drop("site_id", "pollutant")
    ) == approx_rows(
        ("A", 2, 4.5, sqrt((9 + 144) / 2), -1.0),
        ("B", 2, 4.5, sqrt((144 + 9) / 2), -1.0),
        ("C", 2, -9.0, 9.0, None),
        ("D", 0, None, None, None),
        ("E", 2, 1e20, 1e20, None),
        ("F", 2, -1e20, 1e20, None),
    )


def test_missing_report_scaling_and_correlation_for_week_with_gaps(tables):
    daily_values = [
        (1, 10.0, 8.0),
        (2, 20.0, 6.0),
        (5, nan, 7.0),
        (6, 50.0, 0.0),
        (7, 30.0, None),
    ]
    job_args = tables(
        daily_history=[
            (1, september_date(day), no2, o3, 4) for day, no2, o3 in daily_values
        ]
    )
    report = {
        row[1]: row[2:]
        for row in collect_sorted_tuples(exploration.history_missing_report(*job_args))
    }
    assert report["no2"] == (
        7,
        2,
        3,
        september_date(3),
        september_date(5),
        3,
    ) and report["o3"] == (7, 2, 3, september_date(3), september_date(7), 2)
    assert report["wind_speed"] == (
        7,
        2,
        2,
        september_date(3),
        september_date(4),
        2,
    ) and report["humidity"][2:] == (7, september_date(1), september_date(7), 7)

    scaled_rows = collect_sorted_tuples(
        exploration.minmax_scale(*job_args), "no2", "o3", "wind_speed", "humidity"
    )
    assert [row[:2] for row in scaled_rows] == [
        (None, 0.875),
        (0.0, 1.0),
        (0.25, 0.75),
        (0.5, None),
        (1.0, 0.0),
    ]
    assert {row[2:] for row in scaled_rows} == {(0.0, None)}

    correlations = {
        row[1:3]: row[3:]
        for row in collect_sorted_tuples(exploration.correlation_matrix(*job_args))
    }
    assert correlations["no2", "o3"] == correlations["o3", "no2"] == (
        3,
        -1.0,
    ) and correlations["o3", "o3"] == (4, 1.0)
    assert correlations["no2", "wind_speed"] == (4, None) and correlations[
        "no2", "humidity"
    ] == (0, None)


def test_normal_year_profile_averages_weeks_by_month_of_week_end(tables):
    values_by_date = {
        september_date(5, 2022): 10,
        september_date(6, 2022): 20,
        september_date(4, 2023): 45,
        september_date(30, 2023): 7,
        september_date(2, 2024): 3,
    }
    profile_df = exploration.normal_year_profile(
        *tables(
            daily_history=[
                (1, day, float(value)) for day, value in values_by_date.items()
            ]
        )
    )
    assert collect_sorted_tuples(
        profile_df, "cohort", "month_no", "n_weeks", "mean_value"
    ) == [
        ("Current Year", 9, 1, 3.0),
        ("Normal Year", 9, 2, 30.0),
        ("Normal Year", 10, 1, 7.0),
    ]


def test_condition_labels_include_units_and_preserve_nulls(tables):
    job_args = tables(
        feed_weather=[(1, 1, september_date(23), 12.5, 80.0, None, 18.0)],
        feed_pollution=[(1, 1, september_date(23), 39.6)],
    )
    labels_df = dashboard.current_condition_labels(*job_args)
    assert collect_sorted_tuples(
        labels_df,
        "temperature_c",
        "humidity_pct",
        "precipitation_mm",
        "wind_ms",
        "no2",
        "o3",
    ) == [("12 °C", "80 %", None, "5.0 m/s", "40 µg/m³", None)]


def test_join_types_and_date_ranges_when_combining_sources(spark):
    means_df = table(
        spark,
        "site_id long, pollutant string, obs_date date, mean_value double",
        (1, "O3", september_date(1), 5),
    )
    archive_df = table(
        spark, "site_id long, obs_date date, humidity long", (1, september_date(2), 80)
    )
    combined_df = combine.join_archive_sources(means_df, archive_df)
    assert collect_sorted_tuples(combined_df) == [
        (1, september_date(1), None, 5, None),
        (1, september_date(2), None, None, 80),
    ]

    weather_df = table(
        spark,
        WEATHER_FIELDS,
        *((1, september_date(day, 2024), 1.25) for day in (16, 17, 20, 27, 28)),
    )
    pollution_df = table(
        spark,
        POLLUTION_FIELDS,
        *((1, september_date(day, 2024), day) for day in (16, 17, 21, 27, 28)),
    )
    last_year_df = combine.get_last_year_days(
        weather_df, pollution_df, september_date(24)
    )
    assert collect_sorted_tuples(last_year_df, "no2", "mean_temp", "weekday") == [
        (17, 12, "Tuesday"),
        (27, 12, "Friday"),
    ]
    recent_df = combine.get_recent_days(
        weather_df, pollution_df, september_date(24, 2024)
    )
    assert collect_sorted_tuples(recent_df, "obs_date", "no2") == [
        (september_date(17, 2024), 17),
        (september_date(20, 2024), None),
    ]


def test_last_year_lookup_prefers_feed_over_history_even_when_null(tables):
    history_rows = [
        (1, september_date(day, 2024), float(day)) for day in (17, 22, 23, 24, 27)
    ]
    feed_rows = [
        (1, 1, september_date(24)),
        (2, 1, september_date(23, 2024), None),
        (3, 1, september_date(22, 2024), -22.0),
    ]
    lookup_df = features.last_year_lookup(
        *tables(daily_history=history_rows, feed_pollution=feed_rows)
    )
    expected = (
        1,
        "NO2",
        september_date(24),
        24,
        None,
        -22,
        None,
        None,
        None,
        None,
        17,
        27,
    )
    assert collect_sorted_tuples(
        lookup_df.where("pollutant = 'NO2' AND year(obs_date) = 2025")
    ) == [expected]


def test_current_conditions_round_half_to_even_and_truncate_before_subtracting(tables):
    weather_rows = [
        (1, 1, september_date(21)),
        (2, 1, september_date(23), 12.5, 80.9, 1.5, 18.0, 1013.26, 9.0, 150.7),
        (3, 1, september_date(24), 30.0),
    ]
    pollution_rows = [
        (1, 1, september_date(21), 10.9, -0.9),
        (2, 1, september_date(23), 39.5, 119.4),
    ]
    job_args = tables(
        stations=[("A", 1)], feed_weather=weather_rows, feed_pollution=pollution_rows
    )
    assert collect_sorted_tuples(dashboard.current_conditions(*job_args)) == [
        (
            1,
            september_date(23),
            12,
            1013,
            2,
            80,
            150,
            5.0,
            40,
            119,
            "Bad",
            "Good",
            29,
            119,
        )
    ]
    missing_dates = [f"2025-09-{day}" for day in range(16, 23)]
    assert collect_sorted_tuples(dashboard.input_completeness_report(*job_args)) == [
        (1, False, 7 * 9 - 2, sorted(MEASUREMENT_COLUMNS), missing_dates)
    ]


def test_drift_is_measured_against_the_same_month_of_any_year(tables):
    history_rows = [
        (1, september_date(1, 2020), 10.0, 5.0),
        (1, september_date(30, 2022), 30.0, 5.0),
        (1, date(2022, 10, 1), 99.0, 99.0),
    ]
    feed_rows = [
        (1, 1, september_date(15), 99.0),
        (2, 1, september_date(16), 30.0, 6.0),
        (3, 1, september_date(23), 40.0, nan),
        (1, 2, september_date(23), 1.0),
    ]
    drift_df = monitoring.live_input_drift(
        *tables(daily_history=history_rows, feed_pollution=feed_rows)
    )
    assert collect_sorted_tuples(drift_df.where("measure IN ('no2', 'o3')")) == [
        (1, "no2", 2, 2, 35.0, 20.0, 10.0, 1.5, 1),
        (1, "o3", 1, 2, 6.0, 5.0, 0.0, None, 1),
        (2, "no2", 1, 0, 1.0, None, None, None, None),
        (2, "o3", 0, 0, None, None, None, None, None),
    ]


def test_calendar_features_for_a_sunday_in_april(tables):
    job_args = tables(daily_history=[(1, date(2024, 4, 7))])
    row = features.calendar_features(*job_args).first()
    assert {6, "Sunday", 4, "April", 2024} <= set(row)
    cyclical_features = row.weekday_sin, row.weekday_cos, row.month_sin, row.month_cos
    assert cyclical_features == pytest.approx((-0.78183148, 0.62348980, 1, 0))
    assert (
        features.calendar_one_hot(*job_args).first()[2:]
        == (0,) * 6 + (1,) + (0, 0, 0, 1) + (0,) * 8
    )


def test_lags_weekday_profile_and_exceedances_for_short_history(tables):
    values_by_offset = {0: 50.0, 1: 39.5, 2: 80.0, 4: 80.0, 8: 20.5}
    job_args = tables(
        daily_history=[
            (1, date(2023, 12, 31) + timedelta(offset), value)
            for offset, value in values_by_offset.items()
        ]
    )

    def collect_no2_rows(df):
        return collect_sorted_tuples(
            df.where("pollutant = 'NO2'").drop("site_id", "pollutant")
        )

    assert collect_no2_rows(features.lag_lead_features(*job_args, lags=2, leads=1))[
        3:
    ] == [
        (date(2024, 1, 4), 80, 80, 39.5, 20.5),
        (date(2024, 1, 8), 20.5, 80, 80, None),
    ]
    assert [
        row[-1] for row in collect_no2_rows(exploration.weekday_profile(*job_args))
    ] == [30, 80, None, 80, None, None, 50]
    assert collect_no2_rows(exploration.limit_exceedance_summary(*job_args)) == [
        (2023, 1, 1, 0, 1, 50, date(2023, 12, 31)),
        (2024, 4, 3, 2, 2, 80, date(2024, 1, 2)),
    ]


def test_early_stopping_triggers_after_twenty_epochs_without_improvement_even_on_last_epoch(
    tables,
):
    val_loss_curves = [
        [2.0, 1.0, *[1.0] * 19],
        [2.0, 1.0, *[1.0] * 20],
        [3.0, *[nan] * 20, 0.1],
        [],
    ]
    job_args = tables(
        training_runs=[
            (run_id, 1, None, None, None, [9.0, 8.0], curve)
            for run_id, curve in enumerate(val_loss_curves)
        ]
    )
    columns = [
        "run_id",
        "stop_epoch",
        "stopped_early",
        "best_epoch",
        "best_val_loss",
        "best_train_loss",
    ]
    assert collect_sorted_tuples(
        tracking.early_stopping_points(*job_args), *columns
    ) == [
        (0, 21, False, 2, 1.0, 8.0),
        (1, 22, True, 2, 1.0, 8.0),
        (2, 21, True, 1, 3.0, 9.0),
        (3, 0, False, None, None, None),
    ]
    best_trials_df = tracking.best_trial_per_search(*job_args)
    assert collect_sorted_tuples(
        best_trials_df, "n_runs", "n_scored", "best_run_id", "best_val_loss"
    ) == [(4, 3, 0, 1.0)]
