"""Edge-case tests for column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from plumecast.functions import errors, limits, alias_columns, numbers, times, units
from plumecast.functions.calendar import week_end, weekday_name
from tests.support import table


def assert_column_results(spark, data_type, column_fn, expected):
    df = table(spark, f"value {data_type}", *[(value,) for value in expected])
    assert dict(df.select("value", column_fn("value")).collect()) == expected


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid = {"  12": 12.0, "12.0": 12.0, "-.5": -0.5, "+3.": 3.0, "1E-2\t": 0.01}
    invalid = [
        "",
        " ",
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "<2",
        "1d",
        "0x10",
        "1 2",
        "١٢",
        " 12",
        None,
    ]
    assert_column_results(
        spark, "string", numbers.parse_number, valid | dict.fromkeys(invalid)
    )


def test_parse_whole_number_truncates_toward_zero_without_precision_loss(spark):
    expected = {
        "12.9": 12,
        "-12.9": -12,
        "-.9": 0,
        "1.5e1": 15,
        "9007199254740993": 2**53 + 1,
        str(2**63): None,
    }
    assert_column_results(
        spark,
        "string",
        numbers.parse_whole_number,
        expected | {"1e19": None, "NaN": None},
    )


def test_rounds_half_to_even(spark):
    assert_column_results(
        spark,
        "double",
        numbers.round_half_even,
        {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2, 2.0**63: None, None: None},
    )


def test_parse_local_time_ignores_offset(spark):
    three_am = datetime(2024, 3, 31, 3)
    expected = {
        "20240331 03:00": three_am,
        "2024-03-31T03:00:00+02:00": three_am,
        "2024-03-31T03:00:00": three_am,
    }
    expected["20240310 02:30"] = datetime(2024, 3, 10, 2, 30)
    invalid = [
        "20240230 00:00",
        "20240331 24:00",
        "2024-03-31 03:00:00",
        "2024-03-31T03:00",
        "20240331 03:00\n",
    ]
    assert_column_results(
        spark, "string", times.parse_local_time, expected | dict.fromkeys(invalid)
    )


def test_parse_utc_time_requires_and_applies_offset(spark):
    expected = {
        "2024-01-01T00:30:00+01:00": datetime(2023, 12, 31, 23, 30),
        "2024-01-01T00:30:00-00:45": datetime(2024, 1, 1, 1, 15),
        "2024-01-01T00:30:00Z": datetime(2024, 1, 1, 0, 30),
        "2024-01-01T00:30:00": None,
        "pending": None,
    }
    assert_column_results(spark, "string", times.parse_utc_time, expected)


def test_parse_compact_date_returns_null_for_invalid_dates(spark):
    expected = {20240229: date(2024, 2, 29), 20230229: None, 2024011: None, -1: None}
    assert_column_results(spark, "int", times.parse_compact_date, expected)


def test_service_day_is_start_inclusive_and_end_exclusive(spark):
    expected = {
        datetime(2025, 3, 8, 9): date(2025, 3, 9),
        datetime(2025, 3, 9, 8, 59, 59): date(2025, 3, 9),
    }
    assert_column_results(
        spark,
        "timestamp_ntz",
        times.service_date,
        expected | {datetime(2025, 3, 9, 9): date(2025, 3, 10)},
    )


def test_weeks_run_from_monday_to_sunday(spark):
    monday = date(2024, 1, 1)
    sunday = date(2024, 1, 7)
    assert_column_results(spark, "date", week_end, {monday: sunday, sunday: sunday})
    assert_column_results(
        spark, "date", weekday_name, {monday: "Monday", sunday: "Sunday", None: None}
    )


def test_truncated_and_rounded_weather_unit_conversions(spark):
    weather_df = table(
        spark, "feed_weather", (1, 1, None, -0.55, 84.8, None, 22.3, 1019.3)
    )
    columns = ["wind_speed", "pressure", "humidity", "mean_temp", "precipitation"]
    assert weather_df.select(*alias_columns(units.truncated_weather())).select(
        columns
    ).first() == (61, 10193, 84, -5, None)
    assert weather_df.select(*alias_columns(units.rounded_weather())).select(
        columns
    ).first() == (62, 10190, 85, -6, None)


def test_status_uses_rounded_value_and_severity_band_uses_exact_value(spark):
    assert_column_results(
        spark,
        "double",
        lambda value: limits.air_quality_status(value, 40),
        {39.4: "Good", 39.5: "Bad", 80.0: "Bad", None: None},
    )
    bands = {39.6: "low", 40.0: "middle", 80.0: "high", None: None}
    assert_column_results(
        spark, "double", lambda value: limits.severity_band(value, 40), bands
    )


def test_status_and_severity_band_are_null_for_pollutant_without_limit(spark):
    statuses = {"O3": "Good", "PM10": None}
    assert_column_results(
        spark,
        "string",
        lambda pollutant: limits.air_quality_status(
            lit(1.0), limits.get_pollutant_limit(pollutant)
        ),
        statuses,
    )
    bands = {"O3": "low", "PM10": None}
    assert_column_results(
        spark,
        "string",
        lambda pollutant: limits.severity_band(
            lit(1.0), limits.get_pollutant_limit(pollutant)
        ),
        bands,
    )


def test_error_is_zero_when_predicted_and_actual_are_both_zero(spark):
    predictions_df = table(
        spark, "predicted double, actual double", (0.0, 0.0), (-1.0, 1.0)
    )
    assert predictions_df.agg(errors.smape(), errors.mean_squared_error()).first() == (
        1.0,
        2.0,
    )
