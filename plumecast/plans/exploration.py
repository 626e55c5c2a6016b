"""Exploratory analysis of the daily history: summary statistics, correlations, gaps, seasonality and exceedances."""

from pyspark.sql import DataFrame, SparkSession

from plumecast.domain import DAYS_PER_YEAR, MEASUREMENT_COLUMNS, SITE_SERIES_KEY
from plumecast.operators import air_quality, seasons, statistics
from plumecast.operators.columns import unpivot_pollutants
from plumecast.operators.filters import drop_incomplete, filter_latest_year
from plumecast.operators.scaling import apply_minmax_scaling
from plumecast.operators.series import change_since_previous, fill_date_gaps
from plumecast.runtime import spread
from plumecast.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def _read_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_pollutants(_read_history(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation, variance, minimum and maximum of each measure per site."""
    return statistics.compute_column_stats(_read_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the pollutant and weather measures per site."""
    return statistics.compute_correlations(spread(_read_history(spark, data_dir)))


def history_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and date range of missing days per site and measure."""
    return statistics.summarize_missing_days(_read_history(spark, data_dir))


def complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows in which every measure is non-null."""
    return drop_incomplete(_read_history(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each measure in the history to [0, 1] per site."""
    return apply_minmax_scaling(_read_history(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rows for missing dates in the history and forward-fill null values."""
    return fill_date_gaps(_read_history(spark, data_dir), MEASUREMENT_COLUMNS)


def seasonal_decompose(
    spark: SparkSession, data_dir: str, *, period: int = DAYS_PER_YEAR
) -> DataFrame:
    """Decompose each pollutant series into additive trend, seasonal and residual components."""
    return seasons.decompose(_read_pollution(spark, data_dir), period)


def weekly_mean_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mean pollution over each site's latest year."""
    return seasons.compute_weekly_means(
        unpivot_pollutants(filter_latest_year(_read_history(spark, data_dir)))
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution per site and day of the week."""
    return seasons.compute_weekday_means(_read_pollution(spark, data_dir))


def normal_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly pollution in its latest year with the normal year (the mean of earlier years)."""
    return seasons.compute_normal_year(_read_pollution(spark, data_dir))


def normal_year_confidence_band(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Compute the monthly profiles of the latest and normal years with 95% bootstrap confidence intervals."""
    return seasons.compute_normal_year_with_ci(
        _read_pollution(spark, data_dir), seed=seed
    )


def daily_limit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each historical day with its Good or Bad status, severity band and change from the previous row."""
    labelled = air_quality.with_status(_read_pollution(spark, data_dir))
    return labelled.withColumn(
        "delta", change_since_previous("concentration", SITE_SERIES_KEY)
    )


def limit_exceedance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exceedance days, the longest exceedance streak and the peak value per site, pollutant and year."""
    return air_quality.summarize_yearly_exceedances(_read_pollution(spark, data_dir))
