"""Metrics for the public dashboard and the operator page."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    datediff,
    explode,
    lead,
    lit,
    sort_array,
    when,
)

from plumecast.domain import (
    FORECAST_HORIZON_DAYS,
    POLLUTANT_LIMITS,
    MEASUREMENT_COLUMNS,
    POLLUTANTS,
    RECENT_DAYS,
    SITE_DAY_KEY,
    SITE_SERIES_KEY,
)
from plumecast.functions import alias_columns
from plumecast.functions.limits import (
    get_pollutant_limit,
    severity_band,
    air_quality_status,
)
from plumecast.functions.numbers import round_half_even
from plumecast.functions.units import DISPLAY_UNITS, display_weather, format_with_unit
from plumecast.operators.accuracy import average_over_horizons
from plumecast.operators.columns import unpivot_pollutants
from plumecast.operators.filters import all_not_null, filter_trailing_days
from plumecast.operators.forecasts import filter_by_issue_date
from plumecast.operators.series import change_since_previous, date_ordered_window


def _explode_date_range(as_of: date, days_back: int, days_ahead: int) -> Column:
    return explode(
        lit([as_of + timedelta(offset) for offset in range(-days_back, days_ahead + 1)])
    )


def get_current_conditions(recent: DataFrame) -> DataFrame:
    """Return each site's latest day in display units, with each pollutant's status and change from the previous row."""
    limits = {pollutant.lower(): limit for pollutant, limit in POLLUTANT_LIMITS.items()}
    metrics = display_weather() | {name: round_half_even(name) for name in limits}
    metrics |= {
        f"{name}_status": air_quality_status(name, limit)
        for name, limit in limits.items()
    }
    metrics |= {f"{name}_delta": change_since_previous(name) for name in limits}
    metrics["_is_latest"] = lead("obs_date").over(date_ordered_window()).isNull()
    return (
        recent.select(*SITE_DAY_KEY, *alias_columns(metrics))
        .where("_is_latest")
        .drop("_is_latest")
    )


def format_current_conditions(conditions: DataFrame) -> DataFrame:
    """Format the metrics from ``get_current_conditions`` as display strings with units."""
    return conditions.withColumns(
        {metric: format_with_unit(metric) for metric in DISPLAY_UNITS}
    )


def build_timeline(pollution: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """Return the last eight days of observations and the forecasts issued on ``as_of`` for every known site."""
    join_keys = [*SITE_SERIES_KEY, "timeline_date"]
    sites = pollution.select("site_id").union(history.select("site_id")).distinct()
    date_spine = sites.withColumn(
        "pollutant", explode(lit(list(POLLUTANTS)))
    ).withColumn(
        "timeline_date", _explode_date_range(as_of, RECENT_DAYS, FORECAST_HORIZON_DAYS)
    )
    observed = unpivot_pollutants(
        filter_trailing_days(pollution, as_of)
    ).withColumnRenamed("obs_date", "timeline_date")
    upcoming = filter_by_issue_date(history, as_of).where(col("target_date") > as_of)
    forecast = upcoming.selectExpr(
        *SITE_SERIES_KEY,
        "target_date AS timeline_date",
        "prediction_value AS concentration",
    )
    return date_spine.join(observed.unionByName(forecast), join_keys, "left").select(
        *join_keys,
        when(col("timeline_date") > as_of, "forecast")
        .otherwise("observed")
        .alias("kind"),
        "concentration",
        severity_band("concentration", get_pollutant_limit()).alias("band"),
    )


def check_completeness(sites: DataFrame, daily: DataFrame, as_of: date) -> DataFrame:
    """Report each site's missing measures and dates over the last eight days. An absent row counts as all null."""
    site_days = sites.withColumn(
        "obs_date", _explode_date_range(as_of, RECENT_DAYS, 0)
    ).join(daily, list(SITE_DAY_KEY), "left")
    n_missing = count("*") * len(MEASUREMENT_COLUMNS) - sum(
        count(name) for name in MEASUREMENT_COLUMNS
    )
    missing_measures = [
        when(count(name) < count("*"), name) for name in sorted(MEASUREMENT_COLUMNS)
    ]
    incomplete_date = when(
        ~all_not_null(MEASUREMENT_COLUMNS), col("obs_date").cast("string")
    )
    return site_days.groupBy("site_id").agg(
        (n_missing == 0).alias("is_complete"),
        n_missing.alias("n_missing"),
        array_compact(array(*missing_measures)).alias("missing_measures"),
        sort_array(collect_list(incomplete_date)).alias("missing_dates"),
    )


def build_daily_digest(
    pollution: DataFrame,
    history: DataFrame,
    horizon_scores: DataFrame,
    fetch_ranges: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the observation, forecasts, accuracy and next fetch dates per pollutant and site in ``fetch_ranges``."""
    series_keys = list(SITE_SERIES_KEY)
    horizon = datediff("target_date", "date_predicted")
    forecast_cols = {
        f"forecast_{h}": F.max(when(horizon == h, col("prediction_value")))
        for h in range(1, FORECAST_HORIZON_DAYS + 1)
    }
    next_dates = {
        f"next_{feed}_date": F.max(when(col("feed") == feed, col("start_date")))
        for feed in ("weather", "pollution")
    }
    return (
        fetch_ranges.groupBy("site_id")
        .agg(*alias_columns(next_dates))
        .withColumn("pollutant", explode(lit(list(POLLUTANTS))))
        .join(
            unpivot_pollutants(pollution.where(col("obs_date") == as_of)),
            series_keys,
            "left",
        )
        .join(
            filter_by_issue_date(history, as_of)
            .groupBy(series_keys)
            .agg(*alias_columns(forecast_cols)),
            series_keys,
            "left",
        )
        .join(average_over_horizons(horizon_scores), series_keys, "left")
        .fillna({"n_pairs": 0})
        .select(
            *series_keys,
            col("concentration").alias("observed"),
            *forecast_cols,
            "n_pairs",
            "rmse",
            "smape_pct",
            *next_dates,
        )
    )
