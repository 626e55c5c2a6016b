"""Parsing of the raw hourly archive files delivered by the monitoring network.

Files are semicolon-delimited ISO-8859-1 text. The header names one station per column from the sixth field onward,
and the stations and their order can vary by file. Data lines have a timestamp in the fourth field; preamble, footer
and malformed lines do not. Each file is parsed against its own header, which a multi-file CSV read cannot do.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    decode,
    explode,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from plumecast.domain import POLLUTANTS
from plumecast.functions import alias_columns
from plumecast.functions.numbers import parse_number
from plumecast.functions.times import parse_local_time
from plumecast.operators.combine import replicate_per_station

FIRST_YEAR = 2011

# File format. Column indices are 0-based.
_ENCODING = "ISO-8859-1"
_SEPARATOR = ";"
_TIME_COLUMN_INDEX = 3
_FIRST_STATION_COLUMN_INDEX = 5
_FILE_NAME_PATTERN = r"^(\d{4})(?:_(\d\d))?_(.+)\.csv\z"


def read_station_folder(
    spark: SparkSession, folder: str, site_id: int | None = None
) -> DataFrame:
    """Read a directory of raw files into the schema of the ``station_files`` table.

    All files are assigned to ``site_id``; if it is omitted, they must be in ``site_id=<number>`` partition directories.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", site_id is not None)
        .load(folder)
    )
    if site_id is None and "site_id" not in files_df.columns:
        raise ValueError(
            f"give a site_id, or sort the files in {folder} into site_id=<number> subfolders"
        )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        (col("site_id") if site_id is None else lit(site_id))
        .cast("bigint")
        .alias("site_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def _lines(limit: int = -1) -> Column:
    return split(decode("file_bytes", _ENCODING), r"\r?\n", limit)


def _parse_name_and_header(files_df: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    header = split(get(_lines(limit=2), 0), _SEPARATOR)
    year, month, pollutant = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    is_known_pollutant = pollutant.isin(list(pollutants))
    return files_df.withColumns(
        {
            "pollutant": when(is_known_pollutant, pollutant),
            "file_year": when(is_known_pollutant, year.try_cast("int")),
            "file_month": when(is_known_pollutant, month.try_cast("int")),
            "stations": F.slice(header, _FIRST_STATION_COLUMN_INDEX + 1, size(header)),
        }
    )


def filter_accepted_files(
    files_df: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Keep files named ``YYYY[_MM]_<pollutant>.csv`` from ``first_year`` onward, adding their header's ``stations``."""
    return _parse_name_and_header(files_df, pollutants).where(
        col("file_year") >= first_year
    )


def parse_hourly_values(
    files_df: DataFrame, stations_df: DataFrame | None = None
) -> DataFrame:
    """Unpivot accepted files to one row per data line and station. Blank, invalid or missing values become null.

    If ``stations_df`` is given, each file's header is matched against it first and only matching columns are parsed.
    """
    station_columns = transform(
        "stations",
        lambda code, index: struct(
            index.alias("station_index"), code.alias("station_code")
        ),
    )
    if stations_df is None:
        files_df = files_df.withColumn("columns", station_columns)
    else:
        file_key = struct("file_id", "site_id", xxhash64("stations")).alias("file")
        headers_df = filter_registered_stations(
            files_df.select(file_key, "site_id", inline(station_columns)), stations_df
        )
        selected_columns_df = headers_df.groupBy("file").agg(
            collect_set(struct("station_index", "station_code")).alias("columns")
        )
        files_df = files_df.select("*", file_key).join(selected_columns_df, "file")
    lines_df = (
        files_df.select(
            "file_id",
            "site_id",
            "pollutant",
            "columns",
            posexplode(_lines()).alias("line_index", "line"),
        )
        .where(col("line_index") > 0)
        .withColumn("cells", split("line", _SEPARATOR))
        .withColumn("local_time", parse_local_time(get("cells", _TIME_COLUMN_INDEX)))
    )
    # Exploding null drops lines without a timestamp. A filter would be pushed down and split each line a second time.
    return lines_df.select(
        "*", inline(when(col("local_time").isNotNull(), col("columns")))
    ).select(
        "file_id",
        (col("line_index") + 1).alias("line_no"),
        "station_code",
        "site_id",
        "pollutant",
        "local_time",
        parse_number(
            get("cells", col("station_index") + _FIRST_STATION_COLUMN_INDEX)
        ).alias("concentration"),
    )


def filter_registered_stations(df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Keep the rows whose station is registered for their site."""
    return df.join(stations_df, ["site_id", "station_code"], "left_semi").select(
        df.columns
    )


def audit_files(
    files_df: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return one row per file with its validation status (``verdict``), line counts, time range and stations."""
    time_fields = transform(
        F.slice("lines", 2, size("lines")),
        lambda line: get(
            split(line, _SEPARATOR, _TIME_COLUMN_INDEX + 2), _TIME_COLUMN_INDEX
        ),
    )
    verdict = (
        when(col("pollutant").isNull(), "bad_name")
        .when(col("file_year") < first_year, "too_old")
        .when(size("times") == 0, "no_data")
        .otherwise("ok")
    )
    counts = {
        "n_lines": size(array_remove("lines", "")),
        "n_data_lines": size("times"),
        "n_times": size(array_distinct("times")),
    }
    return (
        _parse_name_and_header(files_df, pollutants)
        .withColumn("lines", _lines())
        .withColumn("times", array_compact(transform(time_fields, parse_local_time)))
        .select(
            "file_id",
            "site_id",
            verdict.alias("verdict"),
            "pollutant",
            "file_year",
            "file_month",
            *alias_columns(
                {name: count.cast("bigint") for name, count in counts.items()}
            ),
            array_min("times").alias("first_time"),
            array_max("times").alias("last_time"),
            "file_name",
            "stations",
        )
    )


def build_skip_aggregates() -> dict[str, Column]:
    """Build aggregates over ``audit_files`` output that count skipped files and the non-data lines in valid files."""
    is_valid = col("verdict") == "ok"
    n_skipped_lines = when(is_valid, col("n_lines") - col("n_data_lines") - 1)
    return {
        "skipped_files": count_if(~is_valid),
        "skipped_lines": coalesce(F.sum(n_skipped_lines), lit(0)),
    }


def find_header_mismatches(files_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Find registered stations missing from a delivery (``absent``) and unregistered stations in it (``unwanted``).

    A delivery is all accepted files with the same site and file name, as a large site's stations span several files.
    """
    key_cols = ["site_id", "file_name", "station_code"]
    delivered_df = files_df.select(
        *key_cols[:2], explode(array_remove("stations", "")).alias("station_code")
    )
    expected_df = replicate_per_station(
        files_df.select(*key_cols[:2]).distinct(), stations_df
    )
    combined_df = delivered_df.withColumn("wanted", lit(False)).unionByName(
        expected_df.withColumn("wanted", lit(True))
    )
    return (
        combined_df.groupBy(*key_cols)
        .agg(
            when(bool_and("wanted"), "absent")
            .when(~bool_or("wanted"), "unwanted")
            .alias("problem")
        )
        .where(col("problem").isNotNull())
    )
