"""Parsing of raw station service responses: JSON objects whose ``data`` array holds hourly measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode_outer,
    schema_of_variant,
    transform,
    when,
    zip_with,
)

from plumecast.domain import POLLUTANTS, STATION_SERIES_KEY
from plumecast.functions.numbers import parse_number
from plumecast.functions.times import parse_utc_time, service_date
from plumecast.operators.revisions import keep_latest_by_key

# Response body schema. Entries and their fields are read as strings, so that a malformed one does not affect the rest.
BODY_SCHEMA = "data array<string>"
ENTRY_SCHEMA = (
    "station_number string, formula string, timestamp_measured string, value string"
)

READING_KEY = (*STATION_SERIES_KEY, "measured_at")
RESPONSE_ORDER = ("response_id", "entry_no")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_with_end_marker(body: Column) -> Column:
    """Parse the body as the first element of a two-element array whose second element is an end marker.

    On its own, ``from_json`` ignores text after the first value and may partially parse a truncated body. The marker
    is reached only if the body is exactly one well-formed value.
    """
    wrapped_json = concat(lit("["), body, lit(', {"end_of_body": true}]'))
    return from_json(
        wrapped_json, f"array<struct<{BODY_SCHEMA}, end_of_body boolean>>", _STRICT_JSON
    )


def _flag_string_entries(body: Column) -> Column:
    """Flag the ``data`` entries that are JSON strings, since a string-encoded object would otherwise parse as an object.

    Such a string requires escape characters, so only bodies containing a backslash are parsed again.
    """
    entries = from_json(body, "data array<variant>", _STRICT_JSON)["data"]
    return when(
        body.contains("\\"),
        transform(entries, lambda entry: schema_of_variant(entry) == "STRING"),
    )


def parse_entries(responses_df: DataFrame) -> DataFrame:
    """Parse each ``data`` entry into a typed row, with null for missing or invalid fields.

    A response without entries yields one row with a null ``entry_no``. Its ``problem`` is ``failed`` for an HTTP error,
    ``malformed`` for a body that is not a complete JSON object with a ``data`` array, and null for an empty array.
    """

    def null_if_string(entry_json: Column, is_string: Column) -> Column:
        return when(~is_string.eqNullSafe(True), entry_json)

    is_success = col("http_status").eqNullSafe(200)
    metadata_cols = [
        "response_id",
        *STATION_SERIES_KEY,
        "request_date",
        "http_status",
        "problem",
    ]
    return (
        responses_df.withColumn(
            "items", when(is_success, _parse_with_end_marker(col("body")))
        )
        .withColumn(
            "texts",
            expr(
                "if(size(items) = 2 AND get(items, 1).end_of_body, get(items, 0).data, NULL)"
            ),
        )
        .withColumn(
            "problem",
            when(~is_success, "failed").when(col("texts").isNull(), "malformed"),
        )
        .withColumn(
            "texts",
            zip_with(
                "texts",
                coalesce(_flag_string_entries(col("body")), array()),
                null_if_string,
            ),
        )
        .select(*metadata_cols, posexplode_outer("texts").alias("entry_index", "text"))
        .withColumn("entry", from_json("text", ENTRY_SCHEMA, _STRICT_JSON))
        .select(
            *metadata_cols,
            (col("entry_index") + 1).alias("entry_no"),
            "entry.station_number",
            "entry.formula",
            parse_utc_time("entry.timestamp_measured").alias("measured_at"),
            parse_number("entry.value").alias("concentration"),
        )
    )


def get_valid_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries from ``parse_entries`` as the service reported them, deduplicating responses ingested twice."""
    columns = [
        "response_id",
        "entry_no",
        "site_id",
        "station_number",
        "formula",
        "measured_at",
        "concentration",
    ]
    return entries_df.where(col("entry_no").isNotNull()).select(*columns).distinct()


def get_rejected_responses(entries_df: DataFrame) -> DataFrame:
    """Return the failed and malformed responses from ``parse_entries``, with the request parameters needed to retry."""
    rejected_df = entries_df.where(col("problem").isNotNull())
    return rejected_df.select(
        "response_id", *STATION_SERIES_KEY, "request_date", "http_status", "problem"
    ).distinct()


def get_timestamped_readings(entries_df: DataFrame) -> DataFrame:
    """Return the timestamped entries from ``parse_entries`` as readings of the requested station and pollutant."""
    return entries_df.where(col("measured_at").isNotNull()).select(
        *READING_KEY, *RESPONSE_ORDER, "concentration"
    )


def compute_daily_pollution(entries_df: DataFrame) -> DataFrame:
    """Compute mean NO2 and O3 per site and requested service day, using the latest response for each reading."""
    requested_df = entries_df.where(
        col("pollutant").isin(list(POLLUTANTS))
        & (service_date("measured_at") == col("request_date"))
    )
    readings_df = keep_latest_by_key(
        get_timestamped_readings(requested_df), READING_KEY, RESPONSE_ORDER
    )
    mean_exprs = [
        avg(when(col("pollutant") == pollutant, col("concentration"))).alias(
            pollutant.lower()
        )
        for pollutant in POLLUTANTS
    ]
    return (
        readings_df.where(col("concentration").isNotNull())
        .groupBy("site_id", service_date("measured_at").alias("obs_date"))
        .agg(*mean_exprs)
    )
