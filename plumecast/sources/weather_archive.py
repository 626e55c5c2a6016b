"""Clean raw daily weather from the meteorological archive, which has numbers as strings and dates as ``yyyyMMdd``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumecast.domain import SITE_DAY_KEY, WEATHER_COLUMNS
from plumecast.functions.calendar import weekday_name
from plumecast.functions.times import parse_compact_date
from plumecast.operators.columns import coerce_numeric
from plumecast.operators.filters import filter_date_range

# Date range of the data used to build the models.
STUDY_START = date(2011, 1, 1)
STUDY_END = date(2024, 6, 30)


def clean_weather(
    archive_df: DataFrame,
    start: date | None = STUDY_START,
    end: date | None = STUDY_END,
) -> DataFrame:
    """Return one typed row per site and valid date from ``start`` to ``end``. A ``None`` bound is open-ended."""
    parsed_df = archive_df.select(
        "site_id", parse_compact_date("yyyymmdd").alias("obs_date"), *WEATHER_COLUMNS
    )
    filtered_df = filter_date_range(
        parsed_df.where(col("obs_date").isNotNull()), start, end
    )
    typed_df = coerce_numeric(filtered_df, WEATHER_COLUMNS, whole=True)
    return typed_df.dropDuplicates(list(SITE_DAY_KEY)).withColumn(
        "weekday", weekday_name("obs_date")
    )
