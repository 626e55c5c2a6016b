"""Public and operator dashboard tables. ``stores_dir`` is the output directory of the daily run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumecast.operators import dashboard
from plumecast.operators.combine import join_feeds, get_recent_days
from plumecast.operators.filters import get_latest_rows, filter_trailing_days
from plumecast.operators.forecasts import filter_by_horizon, filter_by_issue_date
from plumecast.plans import REPORT_DAY
from plumecast.sources.stores import Stores
from plumecast.sources.tables import read_table


def recent_week_table(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    stores_dir: str | None = None
) -> DataFrame:
    """Return the last eight days of weather and pollution in training units, as used for the day's forecast."""
    return get_recent_days(*Stores(spark, data_dir, stores_dir).feeds(), as_of)


def current_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    stores_dir: str | None = None
) -> DataFrame:
    """Return each site's latest weather in display units and its pollution with status and day-over-day change."""
    return dashboard.get_current_conditions(
        recent_week_table(spark, data_dir, as_of=as_of, stores_dir=stores_dir)
    )


def current_condition_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    stores_dir: str | None = None
) -> DataFrame:
    """Format each site's current conditions as dashboard tile labels, including units."""
    return dashboard.format_current_conditions(
        current_conditions(spark, data_dir, as_of=as_of, stores_dir=stores_dir)
    )


def latest_pollution_rows(
    spark: SparkSession, data_dir: str, *, count: int = 2, stores_dir: str | None = None
) -> DataFrame:
    """Return the latest ``count`` stored pollution rows for each site, even if its feed is stale."""
    return get_latest_rows(Stores(spark, data_dir, stores_dir).read("pollution"), count)


def forecasts_issued_on(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    stores_dir: str | None = None
) -> DataFrame:
    """Return the one-, two- and three-day forecasts issued on ``as_of``."""
    return filter_by_horizon(
        filter_by_issue_date(
            Stores(spark, data_dir, stores_dir).read("forecasts"), as_of
        )
    )


def forecast_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    stores_dir: str | None = None
) -> DataFrame:
    """Build chart data per site and pollutant: eight observed days and three forecast days, with severity bands."""
    stores = Stores(spark, data_dir, stores_dir)
    return dashboard.build_timeline(
        stores.read("pollution"), stores.read("forecasts"), as_of
    )


def input_completeness_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    stores_dir: str | None = None
) -> DataFrame:
    """Check each site's last eight days of input for completeness and list the missing measures and dates."""
    sites = read_table(spark, data_dir, "stations").select("site_id").distinct()
    weather, pollution = (
        filter_trailing_days(feed, as_of)
        for feed in Stores(spark, data_dir, stores_dir).feeds()
    )
    return dashboard.check_completeness(sites, join_feeds(weather, pollution), as_of)
