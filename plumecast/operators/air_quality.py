"""Compare daily pollution with air quality limits. Inputs need ``pollutant`` and ``concentration`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    struct,
    unix_date,
    when,
    year,
)

from plumecast.domain import POLLUTANT_LIMITS, SITE_SERIES_KEY
from plumecast.functions.limits import (
    exceeds_limit,
    get_pollutant_limit,
    severity_band,
    air_quality_status,
)
from plumecast.operators.series import date_ordered_window, expanding_window


def with_status(
    df: DataFrame, limits: Mapping[str, float] = POLLUTANT_LIMITS
) -> DataFrame:
    """Add the ``status`` (Good or Bad) and severity ``band`` of each concentration."""
    limit = get_pollutant_limit("pollutant", limits)
    return df.withColumns(
        {
            "status": air_quality_status("concentration", limit),
            "band": severity_band("concentration", limit),
        }
    )


def summarize_yearly_exceedances(
    daily_df: DataFrame,
    limits: Mapping[str, float] = POLLUTANT_LIMITS,
    keys: Sequence[str] = SITE_SERIES_KEY,
) -> DataFrame:
    """Compute exceedance and high-band day counts, the longest exceedance streak and the peak per series and year."""
    year_keys = [*keys, "year_no"]
    limit = get_pollutant_limit("pollutant", limits)
    epoch_day = unix_date("obs_date")
    exceedance_day = when(exceeds_limit("concentration", limit), epoch_day)
    is_streak_start = (
        ~lag(exceedance_day)
        .over(date_ordered_window(year_keys))
        .eqNullSafe(epoch_day - 1)
    )
    return (
        daily_df.where(col("concentration").isNotNull())
        .withColumn("year_no", year("obs_date"))
        .withColumn("spell_start", when(is_streak_start, exceedance_day))
        .withColumn(
            "spell_length",
            exceedance_day - F.max("spell_start").over(expanding_window(year_keys)) + 1,
        )
        .groupBy(*year_keys)
        .agg(
            count("*").alias("n_days"),
            count("spell_length").alias("n_bad"),
            count_if(severity_band("concentration", limit) == "high").alias("n_high"),
            coalesce(F.max("spell_length"), lit(0))
            .cast("bigint")
            .alias("longest_spell"),
            F.max("concentration").alias("peak_value"),
            max_by("obs_date", struct("concentration", -epoch_day)).alias("peak_date"),
        )
    )
