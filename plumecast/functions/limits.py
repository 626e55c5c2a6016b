"""Classify concentrations against daily pollutant limits. Null input returns null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, rint, when

from plumecast.domain import POLLUTANT_LIMITS
from plumecast.functions import ColumnLike, as_column


def get_pollutant_limit(
    pollutant: ColumnLike = "pollutant", limits: Mapping[str, float] = POLLUTANT_LIMITS
) -> Column:
    """Look up the limit for a pollutant label, returning null if none is defined."""
    pollutant = as_column(pollutant)
    return coalesce(
        *[when(pollutant == label, limit) for label, limit in limits.items()]
    )


def exceeds_limit(value: ColumnLike, limit: Column | float) -> Column:
    """Check whether the value is at or above the limit after rounding to the integer displayed to users."""
    return rint(value) >= limit


def air_quality_status(value: ColumnLike, limit: Column | float) -> Column:
    """Return ``Bad`` if the rounded value is at or above the limit, otherwise ``Good``."""
    is_bad = exceeds_limit(value, limit)
    return when(is_bad, "Bad").when(~is_bad, "Good")


def severity_band(value: ColumnLike, limit: Column | float) -> Column:
    """Bucket the unrounded value: ``low`` below the limit, ``middle`` below twice the limit, otherwise ``high``."""
    value = as_column(value)
    return (
        when(value < limit, "low")
        .when(value < 2 * limit, "middle")
        .when(value >= 2 * limit, "high")
    )
