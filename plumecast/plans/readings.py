"""Reports on the hourly station feed. A corrected reading always supersedes the original."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumecast.domain import POLLUTANTS
from plumecast.operators import readings
from plumecast.operators.accuracy import compute_percent_metrics, build_baseline_pairs
from plumecast.sources.tables import read_table


def _current(
    spark: SparkSession, data_dir: str, *, with_date: bool = False
) -> DataFrame:
    return readings.deduplicate_readings(
        read_table(spark, data_dir, "hourly_readings"), with_date=with_date
    )


def station_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean concentration per station, pollutant and calendar day."""
    return readings.compute_station_daily_means(
        _current(spark, data_dir, with_date=True), "obs_date"
    )


def block_mean(
    spark: SparkSession, data_dir: str, *, block_size: int = 24
) -> DataFrame:
    """Compute each station's mean over blocks of consecutive readings, for tools that treat a day as 24 rows."""
    return readings.compute_block_means(_current(spark, data_dir), block_size)


def site_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily pollution using the training definition: the mean of its stations' daily means."""
    return readings.compute_site_daily_means(station_daily_mean(spark, data_dir))


def pooled_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily pollution using the serving definition: the mean of all 09:00-to-09:00 readings."""
    return readings.compute_service_day_means(_current(spark, data_dir))


def daily_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew between the two daily mean definitions, per site and pollutant."""
    return readings.compare_daily_mean_definitions(_current(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly coverage and longest outage of each station in the ``stations`` table."""
    return readings.compute_coverage(
        read_table(spark, data_dir, "hourly_readings"),
        read_table(spark, data_dir, "stations"),
    )


def station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation and correlation between each station's daily means and those of its site's other stations.

    An outlier station makes the site average unreliable. A station without peers has zero days and null metrics.
    """
    return readings.compute_peer_agreement(station_daily_mean(spark, data_dir))


def concentration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate median, 95th and 99th percentiles of hourly values per site and pollutant."""
    return readings.summarize_distribution(_current(spark, data_dir))


def baseline_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven-day moving average as a baseline forecast for the next three days."""
    daily_df = site_daily_mean(spark, data_dir).where(
        col("pollutant").isin(list(POLLUTANTS))
    )
    return compute_percent_metrics(
        build_baseline_pairs(daily_df.withColumnRenamed("mean_value", "concentration"))
    )
