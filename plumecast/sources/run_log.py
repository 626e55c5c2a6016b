"""Training run log: one Parquet row per run, with its name, parameters, scores and loss curves."""

import json
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    posexplode,
    struct,
    to_json,
    transform,
)

from plumecast.functions.numbers import nan_to_null
from plumecast.operators.columns import conform_columns
from plumecast.sources.files import Location
from plumecast.sources.tables import empty_table, create_small_dataframe

SCHEMA = (
    "run_id bigint, search_id bigint, run_name string, started_at timestamp_ntz, params map<string, string>, "
    "scores map<string, double>, train_loss array<double>, val_loss array<double>"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A completed training run."""

    run_name: str
    started_at: datetime
    params: Mapping[str, Any]
    scores: Mapping[str, float]
    train_loss: Sequence[float] = ()
    val_loss: Sequence[float] = ()
    search_id: int | None = None
    run_id: int = field(default_factory=lambda: secrets.randbits(62))


def from_tracking_table(training_runs_df: DataFrame) -> DataFrame:
    """Convert rows of the ``training_runs`` table to the run log schema."""
    converted_df = training_runs_df.withColumns(
        {
            "params": from_json(to_json("params"), "map<string, string>"),
            "scores": expr("map('rmse', rmse, 'smape', smape)"),
        }
    )
    return conform_columns(converted_df, SCHEMA)[0]


@dataclass(frozen=True)
class RunLog:
    """An append-only, single-writer log. Each run is one row, so it is logged atomically."""

    spark: SparkSession
    path: str

    def runs(self) -> DataFrame:
        """Return all logged runs."""
        if not Location(self.spark, self.path).exists():
            return empty_table(self.spark, SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def append(self, runs_df: DataFrame) -> None:
        """Append the runs whose ``run_id`` is not already in the log."""
        runs_df.join(self.runs(), "run_id", "left_anti").write.mode("append").parquet(
            self.path
        )

    def record(self, runs: Sequence[Run]) -> None:
        """Log newly completed runs. Parameter values are serialized as JSON."""
        rows = [
            vars(run)
            | {"params": {key: json.dumps(value) for key, value in run.params.items()}}
            for run in runs
        ]
        self.append(create_small_dataframe(self.spark, rows, SCHEMA))

    def metrics(self) -> DataFrame:
        """Return all logged metrics in long format: scores at epoch 0 and losses at their 1-based epoch."""

        def build_series(metric: Column, first_epoch: int, values: Column) -> Column:
            return struct(
                metric.alias("metric"),
                lit(first_epoch).alias("first_epoch"),
                values.alias("numbers"),
            )

        scores = transform(
            map_entries("scores"),
            lambda score: build_series(score["key"], 0, array(score["value"])),
        )
        losses = array(
            *[
                build_series(lit(name), 1, col(name))
                for name in ("train_loss", "val_loss")
            ]
        )
        return (
            self.runs()
            .select(
                "run_id",
                "run_name",
                nan_to_null(col("params")["learning_rate"].try_cast("double")).alias(
                    "learning_rate"
                ),
                inline(concat(scores, losses)),
            )
            .select("*", posexplode("numbers").alias("at", "metric_value"))
            .where(nan_to_null("metric_value").isNotNull())
            .selectExpr(
                "run_id",
                "metric",
                "first_epoch + at AS epoch",
                "run_name",
                "learning_rate",
                "metric_value",
            )
        )
