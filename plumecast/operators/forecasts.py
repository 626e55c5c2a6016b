"""Forecast history operators. Its grain is site, pollutant, issue date (``date_predicted``) and ``target_date``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    posexplode_outer,
)

from plumecast.domain import FORECAST_HORIZON_DAYS, POLLUTANTS, SITE_SERIES_KEY


def explode_forecasts(predictions: DataFrame) -> DataFrame:
    """Explode each ``outputs`` array into one history row per target date, starting the day after ``obs_date``."""
    return predictions.select(
        *SITE_SERIES_KEY, "obs_date", posexplode_outer("outputs")
    ).select(
        *SITE_SERIES_KEY,
        col("obs_date").alias("date_predicted"),
        date_add("obs_date", col("pos") + 1).alias("target_date"),
        col("col").alias("prediction_value"),
    )


def filter_by_issue_date(history: DataFrame, issue_date: date) -> DataFrame:
    """Keep the forecasts issued on ``issue_date``."""
    return history.where(col("date_predicted") == issue_date)


def filter_by_horizon(
    history: DataFrame, min_horizon: int = 1, max_horizon: int = FORECAST_HORIZON_DAYS
) -> DataFrame:
    """Add a ``horizon`` column in days and keep the NO2 and O3 forecasts within the given inclusive range."""
    with_horizon = history.withColumn(
        "horizon", datediff("target_date", "date_predicted")
    )
    return with_horizon.where(
        col("horizon").between(min_horizon, max_horizon)
        & col("pollutant").isin(list(POLLUTANTS))
    )


def exclude_issued_days(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Drop rows whose site and pollutant already have a forecast issued on ``obs_date``, even a partial one."""
    issued = history.select(*SITE_SERIES_KEY, col("date_predicted").alias("obs_date"))
    return candidates.join(issued, [*SITE_SERIES_KEY, "obs_date"], "left_anti")


def find_missing_series(
    sites: DataFrame, served: DataFrame, pollutants: tuple[str, ...] = POLLUTANTS
) -> DataFrame:
    """Return the expected (site, pollutant) pairs that have no row in ``served``."""
    expected = (
        sites.select("site_id")
        .distinct()
        .withColumn("pollutant", explode(lit(list(pollutants))))
    )
    return expected.join(served, list(SITE_SERIES_KEY), "left_anti")
