"""Tests for window operators, statistics and seasonal patterns, using pandas and synthetic signals as references."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from plumecast.domain import SITE_KEY
from plumecast.operators import seasons, series, statistics
from plumecast.operators.filters import (
    get_latest_rows,
    filter_latest_year,
    filter_trailing_days,
)
from plumecast.operators.scaling import apply_minmax_scaling
from plumecast.plans import exploration, exploration_sql
from tests.support import to_sorted_pandas, run_sql, table, collect_sorted_tuples

SCHEMA = "site_id int, obs_date date, concentration double"
START = date(2024, 1, 1)


def make_daily_series(spark, *values_per_site):
    rows = [
        (site_id, START + timedelta(day), v)
        for site_id, values in enumerate(values_per_site)
        for day, v in enumerate(values)
    ]
    return table(spark, SCHEMA, *rows)


def test_moving_average_requires_complete_window(spark):
    sma_df = series.with_moving_average(
        make_daily_series(spark, [1, 2, None, 4, 5, 6]), ["concentration"], 3
    )
    assert [
        mean
        for _, mean in collect_sorted_tuples(sma_df, "obs_date", "concentration_sma_3")
    ] == [None] * 5 + [5.0]


@pytest.mark.parametrize("span", [2, 7, 30])
def test_exponential_average_matches_pandas_across_long_gaps(spark, span):
    rng = np.random.default_rng(1)
    values = np.where(rng.random(6000) < 0.2, np.nan, rng.normal(0, 100, 6000))
    values[:3] = values[1000:4000] = np.nan
    ema_df = series.with_exponential_average(
        make_daily_series(spark, values.tolist(), [5.0] * 9), ["concentration"], span
    )
    actual = to_sorted_pandas(ema_df, "site_id", "obs_date")[
        f"concentration_ema_{span}"
    ]
    np.testing.assert_allclose(
        actual,
        [*pd.Series(values).ewm(span=span).mean(), *[5.0] * 9],
        rtol=1e-10,
        atol=1e-10,
    )


def test_fill_date_gaps_is_idempotent(spark):
    df = table(
        spark,
        SCHEMA,
        (1, START),
        (1, START + timedelta(2), 7.0),
        (1, START + timedelta(4)),
    )
    filled_df = series.fill_date_gaps(df, ["concentration"])
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            filled_df, "obs_date", "concentration", "day_added"
        )
    ]
    assert actual == [
        (None, False),
        (None, True),
        (7.0, False),
        (7.0, True),
        (7.0, False),
    ]
    assert collect_sorted_tuples(
        series.fill_date_gaps(filled_df, ["concentration"]).drop("day_added")
    ) == collect_sorted_tuples(filled_df.drop("day_added"))


def test_date_filter_bounds_are_inclusive(spark):
    df = make_daily_series(spark, range(30))
    assert filter_trailing_days(df, START + timedelta(20)).count() == 8
    assert collect_sorted_tuples(get_latest_rows(df, 2), "concentration") == [
        (28.0,),
        (29.0,),
    ]
    leap_year_df = table(
        spark,
        SCHEMA,
        (1, date(2023, 2, 27)),
        (1, date(2023, 2, 28)),
        (1, date(2024, 2, 29)),
    )
    assert collect_sorted_tuples(filter_latest_year(leap_year_df), "obs_date") == [
        (date(2023, 2, 28),),
        (date(2024, 2, 29),),
    ]


def test_constant_column_has_zero_variance_and_null_correlation_across_partitions(
    spark,
):
    df = (
        make_daily_series(spark, [0.1] * 100)
        .selectExpr("*", "double(unix_date(obs_date)) AS rising")
        .repartition(7)
    )
    columns = ["concentration", "rising"]
    assert collect_sorted_tuples(
        statistics.compute_column_stats(df, columns[:1]), "variance", "std_dev"
    ) == [(0.0, 0.0)]
    assert collect_sorted_tuples(
        statistics.compute_correlations(df, columns), "correlation"
    ) == [(None,), (None,), (None,), (1.0,)]
    assert set(
        collect_sorted_tuples(apply_minmax_scaling(df, columns), "concentration")
    ) == {(0.0,)}


def test_weekly_means_include_empty_interior_weeks(spark):
    df = table(
        spark,
        SCHEMA,
        *[
            (1, date(2024, 1, day), value)
            for value, day in enumerate((6, 7, 8, 25), start=1)
        ],
    )
    weeks = collect_sorted_tuples(
        seasons.compute_weekly_means(df, SITE_KEY), "week_end", "n_days", "mean_value"
    )
    assert [(end.day, *rest) for end, *rest in weeks] == [
        (7, 2, 1.5),
        (14, 1, 3.0),
        (21, 0, None),
        (28, 1, 4.0),
    ]


@pytest.mark.parametrize("cycle", [[3, -1, -2], [4, 0, -1, -3]])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, cycle):
    trend = 10 + 0.5 * np.arange(24)
    seasonal = np.resize(cycle, 24)
    short_series = [1.0] * (2 * len(cycle) - 1)
    components = to_sorted_pandas(
        seasons.decompose(
            make_daily_series(spark, (trend + seasonal).tolist(), short_series),
            len(cycle),
            SITE_KEY,
        ),
        "obs_date",
    )
    interior = slice(len(cycle) // 2, -(len(cycle) // 2))
    assert components.trend.count() == len(trend[interior])
    np.testing.assert_allclose(components.trend[interior], trend[interior])
    np.testing.assert_allclose(components.seasonal, seasonal, atol=1e-12)
    np.testing.assert_allclose(components.residual[interior], 0, atol=1e-12)


@pytest.mark.parametrize("period", [2, 4, 5])
def test_outlier_affects_trend_only_within_its_window(spark, period):
    values = [9.97e36 if day == 11 else float(day) for day in range(30)]
    trend = to_sorted_pandas(
        seasons.decompose(make_daily_series(spark, values), period, SITE_KEY),
        "obs_date",
    ).trend
    unaffected_days = [
        day
        for day in range(period // 2, 30 - period // 2)
        if abs(day - 11) > period // 2
    ]
    np.testing.assert_allclose(trend[unaffected_days], unaffected_days)


def test_confidence_band_matches_brute_force_bootstrap(spark, odd_dir):
    group_cols = ["site_id", "pollutant", "cohort", "month_no"]
    bands = to_sorted_pandas(
        exploration.normal_year_confidence_band(spark, odd_dir), *group_cols
    ).set_index(group_cols)
    weeks = run_sql(
        f"SELECT *, month(week_end) AS month_no FROM ({exploration_sql.COHORT_WEEKS})",
        odd_dir,
    ).to_pandas()
    monthly_groups = weeks.groupby(group_cols).week_mean
    assert len(bands) == monthly_groups.ngroups
    rng = np.random.default_rng(5)
    for group_key, means in monthly_groups:
        band = bands.loc[group_key]
        assert (band.n_weeks, band.mean_value) == (
            len(means),
            pytest.approx(means.mean()),
        )
        if len(means) == 1:
            assert np.isnan([band.band_low, band.band_high]).all()
            continue
        bounds = np.percentile(
            rng.choice(means, (20_000, len(means))).mean(axis=1), [0.5, 5, 95, 99.5]
        )
        assert bounds[0] - 1e-9 <= band.band_low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= band.band_high <= bounds[3] + 1e-9
