"""End-to-end pipelines in which each step reads the tables written by earlier steps."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from plumecast.domain import SITE_DAY_KEY
from plumecast.operators.dashboard import build_daily_digest
from plumecast.plans import REFRESH_DAY, dashboard
from plumecast.plans.archive import merge_archive_into_history
from plumecast.plans.feeds import fetch_ranges
from plumecast.plans.forecasting import daily_forecast_refresh
from plumecast.plans.monitoring import monitor_accuracy
from plumecast.plans.training import train_linear
from plumecast.runtime import run_concurrently, resolve_output_dir
from plumecast.sources.exports import write_parquet
from plumecast.sources.model_store import ServedModels
from plumecast.sources.stores import Stores
from plumecast.sources.training_input import TrainingInput


def refresh_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REFRESH_DAY,
    served: ServedModels = ServedModels(),
) -> DataFrame:
    """Run the daily pipeline: refresh the data, forecast, then build reports from the updated stores.

    Writes the reports ``current_conditions``, ``timeline``, ``input_completeness``, ``forecast_accuracy`` and the next
    day's ``fetch_ranges``, and returns a digest per site and pollutant. The job is idempotent.
    """
    stores_dir = resolve_output_dir(spark, output_dir)
    forecast_history = daily_forecast_refresh(
        spark, data_dir, stores_dir, as_of=as_of, served=served
    )
    report_builders = {
        "current_conditions": partial(dashboard.current_conditions, as_of=as_of),
        "timeline": partial(dashboard.forecast_timeline, as_of=as_of),
        "input_completeness": partial(dashboard.input_completeness_report, as_of=as_of),
        "forecast_accuracy": monitor_accuracy,
        "fetch_ranges": partial(fetch_ranges, as_of=as_of + timedelta(1)),
    }

    def write_report(name: str) -> DataFrame:
        return write_parquet(
            report_builders[name](spark, data_dir, stores_dir=stores_dir),
            f"{stores_dir}/reports/{name}",
        )

    *_, accuracy, next_fetch_ranges = run_concurrently(
        spark, [partial(write_report, name) for name in report_builders]
    )
    return build_daily_digest(
        Stores(spark, data_dir, stores_dir).read("pollution"),
        forecast_history,
        accuracy,
        next_fetch_ranges,
        as_of,
    )


def ingest_and_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert a delivery into the history table, retrain the linear models, and return their test set predictions.

    ``actual_delivered`` flags predictions whose target date was added or replaced by this delivery.
    """
    stores_dir = resolve_output_dir(spark, output_dir)
    merged = merge_archive_into_history(
        spark, data_dir, stores_dir, files_dir=files_dir
    )
    predictions = train_linear(
        spark, data_dir, stores_dir, source=TrainingInput(stores_dir=stores_dir)
    )
    delivered_days = (
        merged.where(col("origin") != "kept")
        .select(*SITE_DAY_KEY, "origin")
        .toDF("site_id", "day", "origin")
    )
    return (
        predictions.withColumn("day", date_add("obs_date", "horizon"))
        .join(delivered_days, ["site_id", "day"], "left")
        .select(
            *predictions.columns[:-1],
            col("origin").isNotNull().alias("actual_delivered"),
            "predicted",
        )
    )
