"""Site-level joins: pollution to weather, and site rows to stations."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, sort_array, struct, when

from plumecast.domain import (
    FORECAST_HORIZON_DAYS,
    DAYS_PER_YEAR,
    MEASUREMENT_COLUMNS,
    POLLUTANTS,
    RECENT_DAYS,
    SITE_DAY_KEY,
    SITE_SERIES_KEY,
)
from plumecast.functions import alias_columns
from plumecast.functions.calendar import weekday_name
from plumecast.functions.units import rounded_weather, truncated_weather
from plumecast.operators.filters import filter_date_range, filter_trailing_days

_STATION_BUCKETS = 1024


def replicate_per_station(site_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Replicate each row for every station at its site, adding ``station_code``.

    The join key is salted with a hash bucket of the station code, so that many tasks share the work of a skewed site.
    """
    salt = pmod(F.hash("station_code"), lit(_STATION_BUCKETS)).alias("_group")
    salted_stations_df = stations_df.select("site_id", salt, "station_code")
    salted_site_df = site_df.join(
        salted_stations_df.drop("station_code").distinct(), "site_id"
    )
    return salted_site_df.join(salted_stations_df, ["site_id", "_group"]).drop("_group")


def collect_station_means(
    station_daily_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Collect sorted ``station_codes`` and their ``station_means`` per site, pollutant and day.

    Every station at the site is included, with a null mean if it has no data for that day.
    """
    group_keys = [*SITE_SERIES_KEY, "obs_date"]
    site_stations_df = stations_df.select("site_id", "station_code").distinct()
    spine_df = replicate_per_station(
        station_daily_df.select(group_keys).distinct(), site_stations_df
    )
    return (
        spine_df.join(station_daily_df, [*group_keys, "station_code"], "left")
        .groupBy(group_keys)
        .agg(
            sort_array(collect_list(struct("station_code", "mean_value"))).alias(
                "cells"
            )
        )
        .selectExpr(
            *group_keys,
            "cells.station_code AS station_codes",
            "cells.mean_value AS station_means"
        )
    )


def join_archive_sources(
    site_means_df: DataFrame,
    weather_df: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Pivot site means to one column per pollutant and full outer join them to the cleaned weather by site and day."""
    pollutant_cols = [
        F.max(when(col("pollutant") == pollutant, col("mean_value"))).alias(
            pollutant.lower()
        )
        for pollutant in pollutants
    ]
    return (
        site_means_df.groupBy(*SITE_DAY_KEY)
        .agg(*pollutant_cols)
        .join(weather_df, list(SITE_DAY_KEY), "full")
    )


def join_feeds(
    weather_df: DataFrame,
    pollution_df: DataFrame,
    how: str = "full",
    *,
    rounded: bool = False
) -> DataFrame:
    """Join the daily weather (left) and pollution (right) feeds, converting weather to archive units."""
    converted_df = weather_df.select(
        *SITE_DAY_KEY,
        *alias_columns(rounded_weather() if rounded else truncated_weather())
    )
    return converted_df.join(pollution_df, list(SITE_DAY_KEY), how).select(
        *SITE_DAY_KEY, *MEASUREMENT_COLUMNS
    )


def get_recent_days(
    weather_df: DataFrame, pollution_df: DataFrame, as_of: date
) -> DataFrame:
    """Return the weather for ``as_of`` and the preceding week, left joined to pollution."""
    recent_df = join_feeds(
        filter_trailing_days(weather_df, as_of),
        filter_trailing_days(pollution_df, as_of),
        "left",
    )
    return recent_df.withColumn("weekday", weekday_name("obs_date"))


def get_last_year_dates(as_of: date) -> list[date]:
    """Return the dates from one week before to three days after the date one year before ``as_of``."""
    return [
        as_of + timedelta(offset - DAYS_PER_YEAR)
        for offset in range(-RECENT_DAYS, FORECAST_HORIZON_DAYS + 1)
    ]


def get_last_year_days(
    weather_df: DataFrame, pollution_df: DataFrame, as_of: date
) -> DataFrame:
    """Inner join the two feeds over the ``get_last_year_dates`` range, with weather rounded to archive units."""
    start_date, *_, end_date = get_last_year_dates(as_of)
    last_year_df = filter_date_range(
        join_feeds(weather_df, pollution_df, "inner", rounded=True),
        start_date,
        end_date,
    )
    return last_year_df.withColumn("weekday", weekday_name("obs_date"))
