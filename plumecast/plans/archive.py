"""Archive ingestion jobs that build the combined daily table from hourly station files and daily weather."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, size, unix_date, when

from plumecast.domain import POLLUTANTS, SITE_DAY_KEY, SITE_SERIES_KEY
from plumecast.functions.calendar import weekday_name
from plumecast.operators.combine import join_archive_sources, collect_station_means
from plumecast.operators.readings import (
    compute_site_daily_means,
    compute_station_daily_means,
)
from plumecast.operators.revisions import upsert_with_origin
from plumecast.runtime import cached, run_concurrently, resolve_output_dir, spread
from plumecast.sources import layouts, station_files
from plumecast.sources.exports import (
    read_csv,
    write_csv,
    write_parquet,
    write_report,
    write_wide_csv,
)
from plumecast.sources.station_files import FIRST_YEAR
from plumecast.sources.stored_table import StoredTable
from plumecast.sources.tables import DAILY_FIELDS, read_table
from plumecast.sources.weather_archive import STUDY_END, STUDY_START, clean_weather

# The wide table of a site with many stations is written in date-range chunks of roughly this many values.
_CELLS_PER_CHUNK = 10_000_000


def _read_delivered_files(
    spark: SparkSession, data_dir: str, files_dir: str | None
) -> DataFrame:
    if files_dir is None:
        return spread(read_table(spark, data_dir, "station_files"))
    return station_files.read_station_folder(spark, files_dir)


def _compute_daily_station_means(
    accepted_files: DataFrame, stations: DataFrame
) -> DataFrame:
    # Aggregate to daily means first, so the join with the station list sees 24x fewer rows.
    return station_files.filter_registered_stations(
        compute_station_daily_means(
            station_files.parse_hourly_values(accepted_files), "local_time"
        ),
        stations,
    )


def _write_audit_report(audit: DataFrame, output_dir: str) -> None:
    write_report(
        audit, output_dir, "station_file_audit", **station_files.build_skip_aggregates()
    )


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    pollutants: Sequence[str] = POLLUTANTS,
    first_year: int = FIRST_YEAR,
    weather_start: date | None = STUDY_START,
    weather_end: date | None = STUDY_END,
) -> DataFrame:
    """Build the combined daily table from station files and archive weather.

    Writes ``by_station``, ``across_stations``, the CSV table ``combined``, and reports of skipped files and lines and
    of missing station columns. Files are read from ``files_dir`` if given, otherwise from the ``station_files`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    files = _read_delivered_files(spark, data_dir, files_dir)
    stations = read_table(spark, data_dir, "stations")
    accepted_files = station_files.filter_accepted_files(files, pollutants, first_year)

    def write_tables() -> DataFrame:
        by_station = write_parquet(
            _compute_daily_station_means(accepted_files, stations),
            f"{output_dir}/by_station",
        )
        across_stations = write_parquet(
            compute_site_daily_means(by_station), f"{output_dir}/across_stations"
        )
        weather = clean_weather_archive(
            spark, data_dir, start=weather_start, end=weather_end
        )
        combined = join_archive_sources(across_stations, weather, pollutants)
        write_csv(combined, f"{output_dir}/combined")
        return read_csv(spark, f"{output_dir}/combined", combined.schema.toDDL())

    def write_reports() -> None:
        with cached(station_files.audit_files(files, pollutants, first_year)) as audit:
            _write_audit_report(audit, output_dir)
            headers = audit.where(col("file_year") >= first_year)
            write_report(
                station_files.find_header_mismatches(headers, stations),
                output_dir,
                "station_columns",
            )

    return run_concurrently(spark, [write_tables, write_reports])[0]


def merge_archive_into_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert a delivery into the history table and return the table with each row's ``origin``: kept, replaced or added.

    The table is seeded from ``daily_history``. Later deliveries rewrite only the affected year partitions.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/history"
    history = StoredTable(
        spark, path, layouts.HISTORY, seed=read_table(spark, data_dir, "daily_history")
    )
    accepted_files = station_files.filter_accepted_files(
        _read_delivered_files(spark, data_dir, files_dir)
    )
    across_stations = compute_site_daily_means(
        _compute_daily_station_means(
            accepted_files, read_table(spark, data_dir, "stations")
        )
    )
    with cached(
        join_archive_sources(
            across_stations, clean_weather_archive(spark, data_dir)
        ).drop("weekday")
    ) as updates:
        affected_partitions = history.rewrite(
            updates,
            lambda existing: upsert_with_origin(
                existing.drop("origin"), updates, SITE_DAY_KEY
            ),
        )
    origin = when(history.layout.within(affected_partitions), col("origin")).otherwise(
        "kept"
    )
    return history.read().withColumn("origin", origin)


def scan_station_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse the station files into a long table of hourly values for registered stations, and report skipped input."""
    files = _read_delivered_files(spark, data_dir, files_dir)
    _write_audit_report(
        station_files.audit_files(files), resolve_output_dir(spark, output_dir)
    )
    return station_files.parse_hourly_values(
        station_files.filter_accepted_files(files),
        read_table(spark, data_dir, "stations"),
    )


def export_by_station_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Export each site's daily means per pollutant as a CSV table with one column per station, and return the rows.

    The tables are written to ``station_tables/site_id=<site>/pollutant=<pollutant>``. Every registered station gets a
    column, even if no data was delivered for it.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    stations = read_table(spark, data_dir, "stations")
    daily_means = _compute_daily_station_means(
        station_files.filter_accepted_files(
            _read_delivered_files(spark, data_dir, files_dir)
        ),
        stations,
    )
    with cached(daily_means):
        export_rows = write_parquet(
            collect_station_means(daily_means, stations), f"{output_dir}/station_lines"
        )
    chunk_id = floor(unix_date("obs_date") / (_CELLS_PER_CHUNK / size("station_codes")))
    export_dir = f"{output_dir}/station_tables"
    write_wide_csv(
        export_rows,
        export_dir,
        SITE_SERIES_KEY,
        "obs_date",
        "station_codes",
        "station_means",
        piece=chunk_id,
    )
    return export_rows


def station_file_audit(
    spark: SparkSession, data_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """Report whether each delivered file can be loaded, along with its period, line counts and time range."""
    return station_files.audit_files(
        _read_delivered_files(spark, data_dir, files_dir)
    ).drop("file_name", "stations")


def absent_station_columns(
    spark: SparkSession, data_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """Report the registered stations missing from each delivery, and any station columns not registered for its site."""
    accepted_files = station_files.filter_accepted_files(
        _read_delivered_files(spark, data_dir, files_dir)
    )
    return station_files.find_header_mismatches(
        accepted_files, read_table(spark, data_dir, "stations")
    )


def clean_weather_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = STUDY_START,
    end: date | None = STUDY_END,
) -> DataFrame:
    """Return the archive weather from ``start`` to ``end`` with typed measures, parsed dates and weekday names."""
    return clean_weather(read_table(spark, data_dir, "weather_archive"), start, end)


def combined_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the daily history as CSV with a header row for other tools, then read it back and return it."""
    path = f"{resolve_output_dir(spark, output_dir)}/history_csv"
    write_csv(
        read_table(spark, data_dir, "daily_history").withColumn(
            "weekday", weekday_name("obs_date")
        ),
        path,
    )
    return read_csv(spark, path, f"{DAILY_FIELDS}, weekday string")
