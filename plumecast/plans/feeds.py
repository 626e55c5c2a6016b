"""Incremental ingestion of the live daily weather and pollution feeds: plan requests, then parse and upsert responses."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from plumecast.domain import SITE_DAY_KEY
from plumecast.functions import alias_columns
from plumecast.functions.units import rounded_weather, truncated_weather
from plumecast.operators import fetching
from plumecast.operators.combine import (
    replicate_per_station,
    get_last_year_days,
    get_last_year_dates,
)
from plumecast.operators.revisions import deduplicate_daily_feed
from plumecast.plans import REFRESH_DAY
from plumecast.runtime import (
    cached,
    checkpoint_dataframe,
    run_concurrently,
    resolve_output_dir,
    spread,
)
from plumecast.sources import layouts, measurement_responses, weather_responses
from plumecast.sources.exports import write_report
from plumecast.sources.stored_table import StoredTable
from plumecast.sources.stores import Stores
from plumecast.sources.tables import read_table


def fetch_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REFRESH_DAY,
    stores_dir: str | None = None,
) -> DataFrame:
    """Compute the next date ranges to fetch per site for current and last-year weather and pollution."""
    sites = read_table(spark, data_dir, "stations").select("site_id").distinct()
    weather, pollution = Stores(spark, data_dir, stores_dir).feeds()
    return fetching.compute_fetch_ranges(
        sites, weather, fetching.build_weather_policies(as_of)
    ).unionByName(
        fetching.compute_fetch_ranges(
            sites, pollution, fetching.build_pollution_policies(as_of)
        )
    )


def request_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REFRESH_DAY,
    stores_dir: str | None = None,
) -> DataFrame:
    """Build the station requests needed to update pollution, flagging completed ones so a load can resume."""
    stations = read_table(spark, data_dir, "stations")
    pollution = Stores(spark, data_dir, stores_dir).read("pollution")
    ranges = fetching.compute_fetch_ranges(
        stations.select("site_id").distinct(),
        pollution,
        fetching.build_pollution_policies(as_of),
    )
    responses = read_table(spark, data_dir, "measurement_responses")
    return fetching.build_station_requests(
        replicate_per_station(ranges, stations), responses
    )


def _read_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_responses.parse_lines(
        read_table(spark, data_dir, "weather_responses")
    )


def _read_measurement_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurement_responses.parse_entries(
        spread(read_table(spark, data_dir, "measurement_responses"))
    )


def parse_weather_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw weather API responses into typed rows, and write a report of failed responses and invalid lines."""
    lines = checkpoint_dataframe(_read_weather_lines(spark, data_dir))
    write_report(
        weather_responses.get_rejected_lines(lines),
        resolve_output_dir(spark, output_dir),
        "weather_problems",
    )
    return weather_responses.get_valid_lines(lines)


def parse_measurement_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw station API responses into typed readings, and write a report of failed and malformed responses."""
    entries = checkpoint_dataframe(_read_measurement_entries(spark, data_dir))
    write_report(
        measurement_responses.get_rejected_responses(entries),
        resolve_output_dir(spark, output_dir),
        "measurement_problems",
    )
    return measurement_responses.get_valid_entries(entries)


def weather_response_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected weather responses and lines with their rejection reasons."""
    return weather_responses.get_rejected_lines(_read_weather_lines(spark, data_dir))


def measurement_response_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed or malformed station responses with their request parameters."""
    return measurement_responses.get_rejected_responses(
        _read_measurement_entries(spark, data_dir)
    )


def harmonize_weather_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored weather feed to archive units, with one truncated and one rounded row per site and day."""
    conversions = {"truncate": truncated_weather(), "round": rounded_weather()}
    structs = [
        struct(lit(name).alias("conversion"), *alias_columns(columns))
        for name, columns in conversions.items()
    ]
    return deduplicate_daily_feed(read_table(spark, data_dir, "feed_weather")).select(
        *SITE_DAY_KEY, inline(array(*structs))
    )


class LiveStores:
    """Manages the daily ``weather`` and ``pollution`` stores in an output directory, refreshed from raw responses.

    Each store is seeded from its feed table in ``data_dir``, or starts empty if that table does not exist. Each also
    has a small companion table of site IDs, so its sites can be listed without scanning any partitions.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = resolve_output_dir(spark, output_dir)
        self.weather, self.pollution = map(
            Stores(spark, data_dir, self.output_dir).open, ("weather", "pollution")
        )

    def refresh_weather(self) -> StoredTable:
        """Upsert daily weather from the valid responses and report the rejected ones."""
        with cached(_read_weather_lines(self.spark, self.data_dir)) as lines:
            daily_weather = weather_responses.get_latest_daily_weather(lines)
            self._update(
                self.weather,
                daily_weather,
                "weather_problems",
                weather_responses.get_rejected_lines(lines),
            )
        return self.weather

    def refresh_pollution(self) -> StoredTable:
        """Upsert daily means from the valid station responses and report the rejected ones."""
        with cached(_read_measurement_entries(self.spark, self.data_dir)) as entries:
            daily_pollution = measurement_responses.compute_daily_pollution(entries)
            self._update(
                self.pollution,
                daily_pollution,
                "measurement_problems",
                measurement_responses.get_rejected_responses(entries),
            )
        return self.pollution

    def refresh(self) -> list[StoredTable]:
        """Refresh both stores concurrently and return them as ``[weather, pollution]``."""
        return run_concurrently(
            self.spark, [self.refresh_weather, self.refresh_pollution]
        )

    def sites(self) -> list[DataFrame]:
        """Return one DataFrame per store listing every site ever written to it."""
        return [
            self._sites_of(store).read() for store in (self.weather, self.pollution)
        ]

    def _sites_of(self, store: StoredTable) -> StoredTable:
        sites_table = StoredTable(self.spark, f"{store.path}_sites", layouts.SITES)
        return (
            sites_table
            if sites_table.exists()
            else replace(sites_table, seed=store.read().select("site_id").distinct())
        )

    def _update(
        self,
        store: StoredTable,
        updates: DataFrame,
        report_name: str,
        rejected: DataFrame,
    ) -> None:
        upsert_tasks = [
            partial(table.upsert, updates) for table in (store, self._sites_of(store))
        ]
        with cached(updates):
            run_concurrently(
                self.spark,
                [
                    *upsert_tasks,
                    partial(write_report, rejected, self.output_dir, report_name),
                ],
            )


def refresh_weather_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the parsed weather responses into the ``weather`` store and return the updated table."""
    return LiveStores(spark, data_dir, output_dir).refresh_weather().read()


def refresh_pollution_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily means of the station responses into the ``pollution`` store and return the updated table."""
    return LiveStores(spark, data_dir, output_dir).refresh_pollution().read()


def refresh_last_year_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REFRESH_DAY,
) -> DataFrame:
    """Refresh both stores and return the 11-day window around ``as_of`` one year earlier, in archive units."""
    stores = LiveStores(spark, data_dir, output_dir).refresh()
    return get_last_year_days(
        *(store.read_days(get_last_year_dates(as_of)) for store in stores), as_of
    )
