"""Window operators over daily series. Offsets count rows, not calendar days, unless the name says otherwise."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    sequence,
    try_subtract,
    unix_date,
    when,
)

from plumecast.domain import SITE_KEY
from plumecast.functions.numbers import truncate
from plumecast.runtime import repartition_by_size


def date_ordered_window(keys: Sequence[str] = SITE_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("obs_date")


def expanding_window(keys: Sequence[str] = SITE_KEY) -> WindowSpec:
    """Return a window from the first row of each series to the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def day_range_window(
    start: int, end: int, keys: Sequence[str] = SITE_KEY
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar days after the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("obs_date"))
        .rangeBetween(start, end)
    )


def last_day_covered(keys: Sequence[str] = SITE_KEY) -> Column:
    """Return the day before the series' next row, or the row's own date if it is the last row."""
    return coalesce(
        date_sub(lead("obs_date").over(date_ordered_window(keys)), 1), "obs_date"
    )


def with_lags_and_leads(
    daily: DataFrame, column: str, lags: int, leads: int, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add the column's previous values as ``lag_<k>`` and its next values as ``lead_<k>``."""
    date_window = date_ordered_window(keys)
    shifted = {f"lag_{k}": lag(column, k).over(date_window) for k in range(1, lags + 1)}
    shifted |= {
        f"lead_{k}": lead(column, k).over(date_window) for k in range(1, leads + 1)
    }
    return daily.withColumns(shifted)


def with_moving_average(
    daily: DataFrame,
    columns: Sequence[str],
    size: int = 7,
    keys: Sequence[str] = SITE_KEY,
    *,
    by_days: bool = False,
) -> DataFrame:
    """Add ``<column>_sma_<size>``: the mean of the last ``size`` rows (or days), or null if any value is missing."""
    window = (
        day_range_window(1 - size, 0, keys)
        if by_days
        else date_ordered_window(keys).rowsBetween(1 - size, 0)
    )
    sma_columns = {
        f"{name}_sma_{size}": when(
            count(name).over(window) == size, avg(name).over(window)
        )
        for name in columns
    }
    return daily.withColumns(sma_columns)


def with_exponential_average(
    daily: DataFrame,
    columns: Sequence[str],
    span: int = 7,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Add ``<column>_ema_<span>``: the exponential moving average, weighting the value k rows back by ``decay ** k``.

    ``decay`` is ``(span - 1) / (span + 1)``. A null has no weight, so its row repeats the previous average.

    The average is a ratio of two cumulative sums with weights that grow by ``1 / decay`` per row. To avoid overflow,
    the weights reset in blocks long enough to grow by a factor of 1e60, and each block carries over the totals of the
    previous block. Older values are ignored, as their weight is less than 1e-60 of the current value's.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    growth = (span + 1) / (span - 1)
    block_size = math.ceil(math.log(1e60, growth))
    current_block_window = expanding_window([*keys, "_stretch"])
    previous_block_window = (
        Window.partitionBy(*keys).orderBy("_stretch").rangeBetween(-1, -1)
    )

    def cumulative_sum(term: Column) -> Column:
        carryover = (
            coalesce(F.sum(term).over(previous_block_window), lit(0.0))
            * growth**-block_size
        )
        return F.sum(term).over(current_block_window) + carryover

    weight = col("_weight")
    ema_columns = {}
    for name in columns:
        has_value = col(name).isNotNull()
        ema_columns[f"{name}_ema_{span}"] = when(
            has_value,
            cumulative_sum(col(name) * weight)
            / cumulative_sum(when(has_value, weight)),
        )
    row_number = F.row_number().over(date_ordered_window(keys))
    return (
        repartition_by_size(daily, keys)
        .withColumns(
            {
                "_stretch": floor(row_number / block_size),
                "_weight": F.pow(growth, row_number % block_size),
            }
        )
        .withColumns(ema_columns)
        .transform(forward_filled, list(ema_columns), keys)
        .drop("_stretch", "_weight")
    )


def forward_filled(
    daily: DataFrame, columns: Sequence[str], keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Forward-fill nulls with the last non-null value in the series. Leading nulls stay null."""
    window = expanding_window(keys)
    return daily.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def fill_date_gaps(
    daily: DataFrame, columns: Sequence[str], keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add a row for every missing date within a series and forward-fill values. ``day_added`` flags the new rows."""
    intervals = forward_filled(
        daily.withColumn("_until", last_day_covered(keys)), columns, keys
    )
    exploded = intervals.withColumn(
        "_day", explode(sequence(unix_date("obs_date"), unix_date("_until")))
    )
    day = date_from_unix_date("_day")
    return exploded.select(
        *keys,
        day.alias("obs_date"),
        *columns,
        (day != col("obs_date")).alias("day_added"),
    )


def change_since_previous(column: str, keys: Sequence[str] = SITE_KEY) -> Column:
    """Return the difference from the previous row's value, after truncating both values to integers."""
    return try_subtract(
        truncate(column), lag(truncate(column)).over(date_ordered_window(keys))
    )
