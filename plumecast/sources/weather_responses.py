"""Parse raw weather API responses: CSV bodies with a header row and columns in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from plumecast.domain import FEED_COLUMNS, SITE_DAY_KEY
from plumecast.functions.numbers import parse_number
from plumecast.functions.times import parse_iso_date
from plumecast.operators.revisions import keep_latest_by_key

# Response body schema: maps each output column to its CSV header name and field parser.
BODY_SCHEMA = {
    "obs_date": ("datetime", parse_iso_date),
    "temp_c": ("temp", parse_number),
    "humidity": ("humidity", parse_number),
    "precip": ("precip", parse_number),
    "windspeed": ("windspeed", parse_number),
    "sealevelpressure": ("sealevelpressure", parse_number),
    "visibility": ("visibility", parse_number),
    "solarradiation": ("solarradiation", parse_number),
}

# Matches a CSV field and its trailing comma. In quoted fields, commas are literal and quotes are escaped by doubling.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _split_csv_line(line: Column) -> Column:
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    unquoted = transform(
        fields, lambda field: regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def parse_lines(responses_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed row, with the rejection reason in ``problem`` for invalid rows.

    A response that failed, is empty or has no date column produces a single row with a null ``line_no``.
    """
    header_positions = [
        (array_position("header", header) - 1).cast("int").alias(name)
        for name, (header, _) in BODY_SCHEMA.items()
    ]
    response_error = (
        when(~col("http_status").eqNullSafe(200), "failed")
        .when(coalesce("body", lit("")) == "", "empty")
        .when(col("position.obs_date") < 0, "no_date_column")
    )
    parseable_lines = when(col("problem").isNull(), col("lines"))
    metadata_cols = ["response_id", "site_id", "http_status", "problem"]
    lines_df = (
        responses_df.withColumn("lines", split("body", r"\r?\n"))
        .withColumn("header", _split_csv_line(get("lines", 0)))
        .withColumn("position", struct(*header_positions))
        .withColumn("problem", response_error)
        .select(
            *metadata_cols,
            "position",
            posexplode_outer(parseable_lines).alias("line_index", "line"),
        )
        .where("line_index IS NULL OR (line_index > 0 AND line != '')")
        .withColumn("cells", _split_csv_line(col("line")))
    )
    value_cols = [
        parse(get("cells", f"position.{name}")).alias(name)
        for name, (_, parse) in BODY_SCHEMA.items()
    ]
    typed_df = lines_df.select(
        *metadata_cols, (col("line_index") + 1).alias("line_no"), *value_cols
    )
    return typed_df.withColumn(
        "problem", coalesce("problem", when(col("obs_date").isNull(), "bad_date"))
    )


def _select_valid_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("problem").isNull()).select(
        "response_id", "line_no", *SITE_DAY_KEY, *FEED_COLUMNS
    )


def get_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_lines``, deduplicating responses that were delivered more than once."""
    return _select_valid_lines(lines_df).dropDuplicates(["response_id", "line_no"])


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the responses and lines that ``parse_lines`` rejected, with the rejection reason."""
    rejected_df = lines_df.where(col("problem").isNotNull())
    return rejected_df.select(
        "response_id", "line_no", "site_id", "http_status", "problem"
    ).distinct()


def get_latest_daily_weather(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid ``parse_lines`` rows by site and day, keeping the last line of the latest response."""
    return keep_latest_by_key(
        _select_valid_lines(lines_df), SITE_DAY_KEY, ["response_id", "line_no"]
    ).select(*SITE_DAY_KEY, *FEED_COLUMNS)
