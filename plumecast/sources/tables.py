"""Schemas and batch and streaming readers for the input tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from plumecast.domain import FEED_COLUMNS, WEATHER_COLUMNS
from plumecast.functions.numbers import nan_to_null
from plumecast.runtime import create_scan_session
from plumecast.sources.files import Location

POLLUTION_FIELDS = "site_id bigint, obs_date date, no2 double, o3 double"
WEATHER_FIELDS = "site_id bigint, obs_date date, " + ", ".join(
    f"{name} double" for name in FEED_COLUMNS
)
DAILY_FIELDS = f"{POLLUTION_FIELDS}, " + ", ".join(
    f"{name} bigint" for name in WEATHER_COLUMNS
)
_MODEL_FIELDS = (
    "pollutant string, model_kind string, features array<string>, feature_mean array<double>, "
    "feature_scale array<double>, target_mean array<double>, target_scale array<double>"
)

SCHEMAS = {
    "stations": "station_code string, site_id bigint, station_name string",
    "station_files": "file_id bigint, site_id bigint, file_name string, file_bytes binary",
    "weather_archive": (
        "site_id bigint, stn bigint, yyyymmdd int, "
        + ", ".join(f"{name} string" for name in WEATHER_COLUMNS)
    ),
    "daily_history": DAILY_FIELDS,
    "hourly_readings": (
        "reading_id bigint, site_id bigint, station_code string, pollutant string, "
        "measured_at timestamp_ntz, received_at timestamp_ntz, concentration double"
    ),
    "feed_weather": f"arrival_id bigint, {WEATHER_FIELDS}",
    "feed_pollution": f"arrival_id bigint, {POLLUTION_FIELDS}",
    "weather_responses": "response_id bigint, site_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "measurement_responses": (
        "response_id bigint, site_id bigint, station_code string, pollutant string, request_date date, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "forecast_history": (
        "site_id bigint, pollutant string, date_predicted date, target_date date, prediction_value double"
    ),
    "published_models": f"{_MODEL_FIELDS}, layers array<struct<weights: array<array<double>>, bias: array<double>>>",
    "saved_tree_models": (
        f"{_MODEL_FIELDS}, trees array<struct<horizon: int, feature_no: array<int>, threshold: array<double>, "
        "below: array<int>, above: array<int>, leaf_value: array<double>>>"
    ),
    "training_runs": (
        "run_id bigint, search_id bigint, run_name string, started_at timestamp_ntz, "
        "params struct<layers: array<int>, dropout_rate: double, batch_size: int, learning_rate: double>, "
        "train_loss array<double>, val_loss array<double>, rmse double, smape double"
    ),
}

# These tables take only a few bytes per row on disk, so a default-sized input split would hold too many rows.
_DENSE_TABLES = ("daily_history", "hourly_readings")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, ``<data_dir>/<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Location(spark, get_table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, replacing NaN with null."""
    schema = SCHEMAS[name]
    path = get_table_path(data_dir, name)
    df = spark.read.schema(schema).parquet(path)
    if name in _DENSE_TABLES and (scan_session := create_scan_session(df)) is not spark:
        # The union binds the scan to the caller's session, and the optimizer prunes the empty side.
        df = empty_table(spark, schema).union(
            scan_session.read.schema(schema).parquet(path)
        )
    return replace_nan_with_null(df)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that picks up new files as they arrive."""
    path = get_table_path(data_dir, name)
    if not Location(spark, path).is_folder():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return replace_nan_with_null(reader.parquet(path))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. Operators expect missing values to be null."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return (
        df.withColumns({name: nan_to_null(name) for name in double_cols})
        if double_cols
        else df
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT fields.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS fields) WHERE false"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for small model metadata, such as one row per trial or per feature."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
