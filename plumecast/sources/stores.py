"""Access to the four incrementally updated tables that are shared between jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumecast.operators.revisions import deduplicate_daily_feed
from plumecast.sources import layouts
from plumecast.sources.stored_table import StoredTable
from plumecast.sources.tables import table_exists, read_table

# Maps each store to its layout and the input table that seeds it.
_STORES = {
    "weather": (layouts.WEATHER, "feed_weather"),
    "pollution": (layouts.POLLUTION, "feed_pollution"),
    "forecasts": (layouts.FORECASTS, "forecast_history"),
    "history": (layouts.HISTORY, "daily_history"),
}


@dataclass(frozen=True)
class Stores:
    """The ``weather``, ``pollution``, ``forecasts`` and ``history`` stores that upstream jobs write to ``folder``.

    Reads fall back to the input table in ``data_dir`` if ``folder`` is unset or the store has not been written yet.
    """

    spark: SparkSession
    data_dir: str
    folder: str | None = None

    def open(self, name: str) -> StoredTable:
        """Open a store for updates. It starts empty if its input table does not exist."""
        layout, source_table = _STORES[name]
        seed_df = (
            self._input(name)
            if table_exists(self.spark, self.data_dir, source_table)
            else None
        )
        return StoredTable(self.spark, f"{self.folder}/{name}", layout, seed_df)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a store, one per key."""
        return self._input(name) if self.folder is None else self.open(name).read()

    def feeds(self) -> list[DataFrame]:
        """Read the current weather and pollution tables."""
        return [self.read("weather"), self.read("pollution")]

    def _input(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, _STORES[name][1])
        return deduplicate_daily_feed(df) if "arrival_id" in df.columns else df
