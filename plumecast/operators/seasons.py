"""Weekly and yearly seasonality. All operators take daily series in long format, with a ``concentration`` column."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    inline_outer,
    lag,
    lead,
    lit,
    month,
    pandas_udf,
    row_number,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
    year,
)

from plumecast.domain import DAYS_PER_YEAR, SITE_SERIES_KEY
from plumecast.functions.calendar import WEEKDAY_NAMES, week_end
from plumecast.operators.series import fill_date_gaps, date_ordered_window
from plumecast.runtime import distribute_package, repartition_by_size


def decompose(
    daily: DataFrame, period: int = DAYS_PER_YEAR, keys: Sequence[str] = SITE_SERIES_KEY
) -> DataFrame:
    """Split each series into ``trend`` + ``seasonal`` + ``residual`` by classical additive decomposition.

    Gaps are forward-filled first. The trend is a centred moving average over one period, so it is null near both ends;
    with an even period its two outermost days get half weight. Series shorter than two periods are dropped.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    date_window = date_ordered_window(keys)
    series_window = Window.partitionBy(*keys)
    half_width = (period - 1) // 2
    series = (
        fill_date_gaps(repartition_by_size(daily, keys), ["concentration"], keys)
        .where(col("concentration").isNotNull())
        .select(
            *keys,
            "obs_date",
            col("concentration").alias("observed"),
            (row_number().over(date_window) - 1).alias("position"),
            count("*").over(series_window).alias("length"),
        )
        .where(col("length") >= 2 * period)
    )
    # Split the series into window-sized blocks, so each moving sum is one block's suffix sum plus the next block's
    # prefix sum. The cost is independent of the period and, unlike a difference of cumulative sums, the result
    # involves no values from outside the window.
    observed = col("observed")
    width = 2 * half_width + 1
    block_window = Window.partitionBy(*keys, floor(col("position") / width))
    prefix_sum = F.sum(observed).over(block_window.orderBy("position"))
    partial_sums = {
        "tail": F.sum(observed).over(block_window.orderBy(desc("position"))),
        "head": when(col("position") % width < width - 1, prefix_sum).otherwise(0.0),
    }
    moving_sum = lag("tail", half_width).over(date_window) + lead(
        "head", half_width
    ).over(date_window)
    if period % 2 == 0:
        moving_sum += (
            lag(observed, half_width + 1).over(date_window)
            + lead(observed, half_width + 1).over(date_window)
        ) / 2
    cycle_mean = avg(when(col("position") < period, col("phase_mean"))).over(
        series_window
    )
    return (
        series.withColumns(partial_sums)
        .withColumns({"trend": moving_sum / period, "phase": col("position") % period})
        .withColumn(
            "phase_mean",
            avg(observed - col("trend")).over(Window.partitionBy(*keys, "phase")),
        )
        .withColumn("seasonal", col("phase_mean") - cycle_mean)
        .selectExpr(
            *keys,
            "obs_date",
            "observed",
            "trend",
            "seasonal",
            "observed - trend - seasonal AS residual",
        )
    )


def compute_weekly_means(
    daily: DataFrame, keys: Sequence[str] = SITE_SERIES_KEY
) -> DataFrame:
    """Compute the mean of each Monday-to-Sunday week in a series' date range, including weeks with no data."""
    weekly = daily.groupBy(*keys, week_end("obs_date").alias("sunday")).agg(
        count("concentration").alias("n_days"), avg("concentration").alias("mean_value")
    )
    days_to_next = datediff(
        lead("sunday").over(Window.partitionBy(*keys).orderBy("sunday")), "sunday"
    )
    is_original_row = col("offset") == 0
    return (
        weekly.withColumn("gap", coalesce(days_to_next - 7, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "gap", lit(7))))
        .select(
            *keys,
            date_add("sunday", "offset").alias("week_end"),
            when(is_original_row, col("n_days")).otherwise(0).alias("n_days"),
            when(is_original_row, col("mean_value")).alias("mean_value"),
        )
    )


def compute_weekday_means(
    daily: DataFrame, keys: Sequence[str] = SITE_SERIES_KEY
) -> DataFrame:
    """Compute the mean for each day of the week (Monday is 0). Always returns seven rows per series."""

    def aggregate_weekday(weekday_no: int, weekday_name: str) -> Column:
        value = when(col("weekday_no") == weekday_no, col("concentration"))
        return struct(
            lit(weekday_no).alias("weekday_no"),
            lit(weekday_name).alias("weekday_name"),
            count(value).alias("n_days"),
            avg(value).alias("mean_value"),
        )

    weekday_stats = array(
        *[aggregate_weekday(index, name) for index, name in enumerate(WEEKDAY_NAMES)]
    )
    with_weekday = daily.withColumn("weekday_no", weekday("obs_date"))
    return (
        with_weekday.groupBy(*keys)
        .agg(weekday_stats.alias("week"))
        .select(*keys, inline_outer("week"))
    )


def _aggregate_cohort_months(
    daily: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_current_year = year("obs_date") == year(
        F.max("obs_date").over(Window.partitionBy(*keys))
    )
    return (
        daily.withColumn(
            "cohort", when(is_current_year, "Current Year").otherwise("Normal Year")
        )
        .where(col("concentration").isNotNull())
        .groupBy(*keys, "cohort", week_end("obs_date").alias("week_end"))
        .agg(avg("concentration").alias("week_mean"))
        .groupBy(*keys, "cohort", month("week_end").alias("month_no"))
        .agg(
            count("*").alias("n_weeks"),
            avg("week_mean").alias("mean_value"),
            *extra_aggs,
        )
    )


def compute_normal_year(
    daily: DataFrame, keys: Sequence[str] = SITE_SERIES_KEY
) -> DataFrame:
    """Average weekly means by month, for a series' latest calendar year and for all earlier years combined.

    Each week is assigned to the month its Sunday falls in.
    """
    return _aggregate_cohort_months(daily, keys)


def compute_normal_year_with_ci(
    daily: DataFrame,
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
    keys: Sequence[str] = SITE_SERIES_KEY,
) -> DataFrame:
    """Extend ``compute_normal_year`` with a bootstrap confidence interval for each mean based on at least two weeks.

    A month's weekly means are collected into one array, which holds at most five values per year of history.
    """
    distribute_package(daily.sparkSession)

    @pandas_udf("band_low double, band_high double")
    def bootstrap_ci_udf(samples: pd.Series) -> pd.DataFrame:
        intervals = [
            _bootstrap_confidence_interval(sample, confidence, resamples, seed)
            for sample in samples
        ]
        return pd.DataFrame(
            intervals, columns=["band_low", "band_high"], dtype="float64"
        )

    monthly = _aggregate_cohort_months(
        daily, keys, sort_array(collect_list("week_mean")).alias("sample")
    )
    return monthly.withColumn("band", bootstrap_ci_udf("sample")).select(
        *monthly.drop("sample").columns, "band.*"
    )


def _bootstrap_confidence_interval(
    sample: np.ndarray, confidence: float, resamples: int, seed: int
) -> tuple[float, float]:
    if len(sample) < 2:
        return np.nan, np.nan
    means = np.sort(_draw_resample_weights(len(sample), resamples, seed) @ sample)
    tail_count = int(resamples * (1 - confidence) / 2)
    lower, upper = np.clip(means[[tail_count, -1 - tail_count]], sample[0], sample[-1])
    return lower, upper


@lru_cache(maxsize=128)
def _draw_resample_weights(size: int, resamples: int, seed: int) -> np.ndarray:
    """Draw each element's weight in each resample. Samples of equal size get the same weights on every executor."""
    return (
        np.random.default_rng([seed, size]).multinomial(
            size, np.full(size, 1 / size), resamples
        )
        / size
    )
