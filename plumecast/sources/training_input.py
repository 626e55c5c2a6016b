"""Training input configuration: the source of the daily history and the features built from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumecast.domain import FORECAST_HORIZON_DAYS
from plumecast.models.blocks import BLOCK_ROWS
from plumecast.operators.features import FeatureSpec
from plumecast.sources.exports import read_csv
from plumecast.sources.stores import Stores
from plumecast.sources.tables import DAILY_FIELDS


@dataclass(frozen=True)
class TrainingInput:
    """Training settings. History comes from ``daily_history``, ``stores_dir``, or the ingest job's ``combined_csv``.

    ``block_rows`` caps the rows per solver matrix. It affects task count and memory use, but not the trained model.
    """

    stores_dir: str | None = None
    combined_csv: str | None = None
    lag_days: int = 7
    sma_days: int = 7
    days_ahead: int = FORECAST_HORIZON_DAYS
    block_rows: int = BLOCK_ROWS

    def history(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the daily history, with one row per site and day."""
        if self.combined_csv is None:
            return Stores(spark, data_dir, self.stores_dir).read("history")
        if self.stores_dir is not None:
            raise ValueError("give stores_dir or combined_csv, not both")
        return read_csv(spark, self.combined_csv, f"{DAILY_FIELDS}, weekday string")

    def spec(self, pollutant: str) -> FeatureSpec:
        """Return the feature and target specification for a pollutant's model."""
        return FeatureSpec(pollutant, self.lag_days, self.sma_days, self.days_ahead)
