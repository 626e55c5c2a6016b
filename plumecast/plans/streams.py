"""Streaming jobs over the input tables. Each job incrementally processes new files and returns its output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint in that directory.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plumecast.domain import FEED_COLUMNS, SITE_DAY_KEY
from plumecast.operators import readings
from plumecast.operators.air_quality import with_status
from plumecast.operators.columns import unpivot_pollutants
from plumecast.runtime import resolve_output_dir
from plumecast.sources import layouts
from plumecast.sources.model_store import ServedModels
from plumecast.sources.stored_table import TableLayout, StoredTable
from plumecast.sources.tables import read_table, stream_table
from plumecast.streaming import maintenance
from plumecast.streaming.forecasts import maintain_forecasts


@dataclass(frozen=True)
class Pace:
    """``files_per_batch`` caps the micro-batch size; ``every_seconds`` makes a job poll for files instead of returning.

    With ``keep_versions``, a run deletes the files it wrote once they have been unreferenced for that many updates.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None
    keep_versions: int | None = None


class _StreamingJob:
    """A streaming job's input source and its dedicated directory for output tables and the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        pace: Pace,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.pace = pace
        self.folder = f"{resolve_output_dir(spark, output_dir)}/streams/{name}"

    def stream(self, table_name: str) -> DataFrame:
        return stream_table(
            self.spark, self.data_dir, table_name, self.pace.files_per_batch
        )

    def table(self, name: str, layout: TableLayout) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            layout,
            keep_versions=self.pace.keep_versions,
        )

    def run(self, writer: DataStreamWriter) -> None:
        maintenance.run(writer, f"{self.folder}/checkpoint", self.pace.every_seconds)


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert a stream of new, late and corrected rows into the daily weather table."""
    job = _StreamingJob(spark, data_dir, output_dir, "weather", pace)
    weather_table = job.table("weather", layouts.WEATHER_UPDATES)
    job.run(maintenance.upsert_latest(job.stream("feed_weather"), weather_table))
    return weather_table.read().select(*SITE_DAY_KEY, "arrival_id", *FEED_COLUMNS)


def stream_latest_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of each site's latest pollution values, with their status and severity band."""
    job = _StreamingJob(spark, data_dir, output_dir, "status", pace)
    status_table = job.table("board", layouts.LATEST_STATUS)
    status_df = with_status(
        unpivot_pollutants(job.stream("feed_pollution"), [*SITE_DAY_KEY, "arrival_id"])
    )
    job.run(maintenance.upsert_latest(status_df, status_table))
    return status_table.read().drop("arrival_id")


def _aggregate_service_days(
    job: _StreamingJob, station_means_df: DataFrame, *extra_count_fields: str
) -> DataFrame:
    station_table, site_table = (
        job.table(
            name,
            replace(layout, schema=", ".join([layout.schema, *extra_count_fields])),
        )
        for name, layout in {
            "by_station": layouts.STATION_SERVICE_DAYS,
            "means": layouts.SERVICE_DAYS,
        }.items()
    )
    job.run(
        maintenance.maintain_service_day_means(
            station_means_df, station_table, site_table
        )
    )
    return site_table.read()


def stream_window_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each site's 09:00-to-09:00 means, accepting arbitrarily late readings and corrections."""
    job = _StreamingJob(spark, data_dir, output_dir, "open_days", pace)
    arrivals_df = readings.collect_arrivals_by_station_day(
        job.stream("hourly_readings")
    )
    return _aggregate_service_days(job, readings.compute_arrival_means(arrivals_df))


def stream_closed_day_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain 09:00-to-09:00 means that are finalized one day after the window ends, and count later arrivals."""
    job = _StreamingJob(spark, data_dir, output_dir, "closed_days", pace)
    arrivals_df = readings.collect_arrivals_by_station_day(
        job.stream("hourly_readings"), "received_at"
    )
    return _aggregate_service_days(
        job, readings.compute_finalized_arrival_means(arrivals_df), "n_late bigint"
    )


def stream_archive_daily_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the daily means per station as archive files arrive."""
    job = _StreamingJob(spark, data_dir, output_dir, "archive", pace)
    means_table = job.table("by_station", layouts.STATION_DAYS)
    by_file_table = job.table("by_file", layouts.FILE_DAYS)
    stations_df = read_table(spark, data_dir, "stations")
    job.run(
        maintenance.maintain_station_day_means(
            job.stream("station_files"), stations_df, by_file_table, means_table
        )
    )
    return means_table.read()


def stream_measurement_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert landed station responses into the readings table, keeping the latest response for each reading."""
    job = _StreamingJob(spark, data_dir, output_dir, "measurements", pace)
    readings_table = job.table("readings", layouts.LATEST_READINGS)
    rejected_table = job.table("rejected_responses", layouts.REJECTED_RESPONSES)
    job.run(
        maintenance.upsert_latest_readings(
            job.stream("measurement_responses"), readings_table, rejected_table
        )
    )
    return readings_table.read().drop("entry_no")


def stream_monitor_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily accuracy metrics for the issued forecasts as observations and corrections arrive."""
    job = _StreamingJob(spark, data_dir, output_dir, "accuracy", pace)
    actuals_table = job.table("actuals", layouts.POLLUTION_UPDATES)
    scores_table = job.table("scores", layouts.DAILY_SCORES)
    by_cluster_table = job.table("by_cluster", layouts.CLUSTER_SCORES)
    forecasts_df = read_table(spark, data_dir, "forecast_history")
    job.run(
        maintenance.maintain_daily_scores(
            job.stream("feed_pollution"),
            forecasts_df,
            actuals_table,
            by_cluster_table,
            scores_table,
        )
    )
    return scores_table.read()


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    served: ServedModels = ServedModels(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Insert, update and delete forecasts as daily weather and pollution rows arrive."""
    job = _StreamingJob(spark, data_dir, output_dir, "forecasts", pace)
    feed_tables = job.table("weather", layouts.WEATHER_UPDATES), job.table(
        "pollution", layouts.POLLUTION_UPDATES
    )
    forecasts_table = job.table("forecasts", layouts.FORECASTS)
    models = served.load(spark, data_dir)
    job.run(
        maintain_forecasts(
            job.stream("feed_weather"),
            job.stream("feed_pollution"),
            models,
            *feed_tables,
            forecasts_table,
        )
    )
    return forecasts_table.read()
