"""Build stream writers that merge micro-batches into stored tables. Start a writer by passing it to ``run``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from plumecast.domain import STATION_SERIES_KEY
from plumecast.operators.accuracy import (
    join_actuals,
    pool_percent_metrics,
    compute_partial_metrics,
)
from plumecast.operators.columns import unpivot_pollutants
from plumecast.operators.readings import pool_means, compute_station_daily_means
from plumecast.runtime import cached
from plumecast.sources import measurement_responses, station_files
from plumecast.sources.stored_table import StoredTable


def run(
    writer: DataStreamWriter, checkpoint_dir: str, interval_seconds: int | None = None
) -> None:
    """Process all input available since the last checkpoint and return, or keep polling every ``interval_seconds``."""
    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()


def foreach_cached_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch, caching the batch so it can be reused."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_cached_batch)


def upsert_latest(stream: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Upsert each micro-batch into ``table``, keeping the latest row per key."""
    return stream.writeStream.foreachBatch(lambda batch_df, _: table.upsert(batch_df))


def _upsert_and_reaggregate(
    updates_df: DataFrame, partials_table: StoredTable, means_table: StoredTable
) -> None:
    """Upsert new partial means, then re-aggregate only the affected rows of ``means_table``."""
    with cached(updates_df):
        partials_table.upsert(updates_df)
        affected_keys_df = updates_df.select(*means_table.layout.keys).distinct()
        means_table.upsert(
            pool_means(
                partials_table.read_matching(affected_keys_df), means_table.layout.keys
            )
        )


def maintain_service_day_means(
    means_stream: DataFrame, station_table: StoredTable, site_table: StoredTable
) -> DataStreamWriter:
    """Upsert per-station service-day means from a streaming aggregation, and roll them up by site.

    Spark's state store holds the readings for each station-day, and each micro-batch emits only the days it changed.
    There is no watermark because corrections may arrive arbitrarily late. A replayed batch emits the same rows again.
    """
    writer = means_stream.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, _: _upsert_and_reaggregate(batch_df, station_table, site_table)
    )


def maintain_station_day_means(
    files_stream: DataFrame,
    stations_df: DataFrame,
    file_table: StoredTable,
    station_table: StoredTable,
) -> DataStreamWriter:
    """Maintain daily station means across all files. ``file_table`` stores per-file partial means, not raw lines."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        hourly_df = station_files.parse_hourly_values(
            station_files.filter_accepted_files(batch_df)
        )
        partials_df = compute_station_daily_means(
            hourly_df, "local_time", ["file_id", *STATION_SERIES_KEY]
        )
        _upsert_and_reaggregate(
            station_files.filter_registered_stations(partials_df, stations_df),
            file_table,
            station_table,
        )

    return files_stream.writeStream.foreachBatch(process_batch)


def upsert_latest_readings(
    responses_stream: DataFrame, table: StoredTable, rejected_table: StoredTable
) -> DataStreamWriter:
    """Upsert the latest version of each reading, and quarantine invalid responses in ``rejected_table``."""

    def process_batch(entries_df: DataFrame, _: int) -> None:
        rejected_table.upsert(measurement_responses.get_rejected_responses(entries_df))
        table.upsert(measurement_responses.get_timestamped_readings(entries_df))

    return foreach_cached_batch(
        measurement_responses.parse_entries(responses_stream), process_batch
    )


def maintain_daily_scores(
    pollution_stream: DataFrame,
    forecasts_df: DataFrame,
    actuals_table: StoredTable,
    partials_table: StoredTable,
    scores_table: StoredTable,
) -> DataStreamWriter:
    """Maintain forecast accuracy metrics per target date across all sites.

    Each micro-batch rescores only the site clusters it affects. Totals are aggregated from ``partials_table``, whose
    rows per day are bounded by the number of clusters, regardless of the number of sites.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        periods = actuals_table.upsert(batch_df)
        period_forecasts_df = forecasts_df.where(scores_table.layout.within(periods))
        joined_df = join_actuals(
            period_forecasts_df,
            unpivot_pollutants(actuals_table.read_clusters(batch_df, periods)),
        )
        joined_df = joined_df.withColumn("site_cluster", actuals_table.layout.cluster())
        partials_table.upsert(
            compute_partial_metrics(joined_df, partials_table.layout.keys)
        )
        scores_table.rewrite(
            periods,
            lambda _: pool_percent_metrics(
                partials_table.read(periods), scores_table.layout.keys
            ),
        )

    return foreach_cached_batch(pollution_stream, process_batch)
