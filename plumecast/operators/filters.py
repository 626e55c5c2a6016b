"""Filter rows by date and by completeness."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, desc, row_number

from plumecast.domain import RECENT_DAYS, SITE_KEY


def filter_date_range(
    df: DataFrame, start: date | None, end: date | None, column: str = "obs_date"
) -> DataFrame:
    """Keep rows from ``start`` to ``end``, inclusive. A bound of ``None`` leaves that side open."""
    if start is not None:
        df = df.where(col(column) >= start)
    if end is not None:
        df = df.where(col(column) <= end)
    return df


def filter_trailing_days(
    df: DataFrame, as_of: date, days_back: int = RECENT_DAYS
) -> DataFrame:
    """Keep rows for ``as_of`` and the preceding ``days_back`` days."""
    return filter_date_range(df, as_of - timedelta(days_back), as_of)


def filter_latest_year(daily: DataFrame, keys: Sequence[str] = SITE_KEY) -> DataFrame:
    """Keep rows within one calendar year of each series' latest date."""
    start_date = add_months(F.max("obs_date").over(Window.partitionBy(*keys)), -12)
    return (
        daily.withColumn("_first_day", start_date)
        .where("obs_date >= _first_day")
        .drop("_first_day")
    )


def get_latest_rows(
    daily: DataFrame, count: int, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Return the latest ``count`` rows of each series."""
    recency_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("obs_date"))
    )
    return (
        daily.withColumn("_recency", recency_rank)
        .where(col("_recency") <= count)
        .drop("_recency")
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def drop_incomplete(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    counts: Observation | None = None,
) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    ``counts`` collects ``n_rows`` and ``n_dropped`` during the first action on the result, without an extra pass.
    """
    is_complete = all_not_null(columns or df.columns)
    if counts is not None:
        df = df.observe(
            counts,
            F.count("*").alias("n_rows"),
            count_if(~is_complete).alias("n_dropped"),
        )
    return df.where(is_complete)
