"""Forecast generation: the daily run, backfills after downtime, and batch scoring of the history."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumecast.models.forecaster import Forecaster, forecast, explode_features
from plumecast.operators.combine import join_feeds
from plumecast.operators.features import get_required_dates, build_model_inputs
from plumecast.operators.forecasts import (
    explode_forecasts,
    exclude_issued_days,
    find_missing_series,
)
from plumecast.plans import REFRESH_DAY, REPORT_DAY
from plumecast.plans.feeds import LiveStores
from plumecast.plans.training import Workshop, least_squares
from plumecast.runtime import checkpoint_dataframe, run_concurrently, resolve_output_dir
from plumecast.sources.exports import write_report
from plumecast.sources.model_store import ServedModels, read_published_models
from plumecast.sources.stored_table import StoredTable
from plumecast.sources.stores import Stores
from plumecast.sources.tables import SCHEMAS, empty_table
from plumecast.sources.training_input import TrainingInput


def _build_inputs(daily: DataFrame, models: Sequence[Forecaster]) -> DataFrame:
    return build_model_inputs(daily, [model.spec for model in models])


def _build_inputs_for_date(
    as_of: date, feeds: Sequence[DataFrame], models: Sequence[Forecaster]
) -> DataFrame:
    # Spark cannot push a date predicate down through a window ordered by date, so filter to the required dates first.
    date_filter = col("obs_date").isin(
        get_required_dates([model.spec for model in models], as_of)
    )
    daily = join_feeds(*(feed.where(date_filter) for feed in feeds))
    return _build_inputs(daily, models).where(col("obs_date") == as_of)


def _report_missing_series(
    site_dfs: Sequence[DataFrame], served: DataFrame, output_dir: str, report_name: str
) -> None:
    sites = reduce(DataFrame.union, (df.select("site_id") for df in site_dfs))
    write_report(find_missing_series(sites, served), output_dir, report_name)


def _upsert_forecasts(
    forecasts: DataFrame,
    history: StoredTable,
    site_dfs: Sequence[DataFrame],
    output_dir: str,
) -> None:
    """Upsert forecasts, replacing all stored rows with the same site and issue date, and report missing series."""
    tasks = [
        lambda: history.upsert(
            forecasts,
            withdrawn=history.read_matching(
                forecasts.select("site_id", "date_predicted")
            ),
        ),
        lambda: _report_missing_series(
            site_dfs, forecasts, output_dir, "sites_without_forecast"
        ),
    ]
    run_concurrently(history.spark, tasks)


def daily_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REFRESH_DAY,
    served: ServedModels = ServedModels(),
) -> DataFrame:
    """Run the daily job: refresh both feed stores, upsert the day's forecasts and return the forecast history.

    The stores are ``weather``, ``pollution`` and ``forecasts`` in ``output_dir``. Each step is atomic and
    idempotent, so an interrupted run can be completed by rerunning it. Only the partitions that the
    features require are read.
    """
    models = served.load(spark, data_dir)
    live_stores = LiveStores(spark, data_dir, output_dir)
    feed_stores = live_stores.refresh()
    required_dates = get_required_dates([model.spec for model in models], as_of)
    feeds = [store.read_days(required_dates) for store in feed_stores]
    history = Stores(spark, data_dir, live_stores.output_dir).open("forecasts")
    forecasts = checkpoint_dataframe(
        explode_forecasts(
            forecast(_build_inputs_for_date(as_of, feeds, models), models)
        )
    )
    _upsert_forecasts(forecasts, history, live_stores.sites(), live_stores.output_dir)
    return history.read()


def backfill_forecast_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    served: ServedModels = ServedModels(),
) -> DataFrame:
    """Backfill forecasts for dates that have complete inputs but no stored forecast, and return only the new rows.

    Uses the stores that the daily run maintains in ``output_dir``.
    """
    models = served.load(spark, data_dir)
    stores = Stores(spark, data_dir, resolve_output_dir(spark, output_dir))
    history = stores.open("forecasts")
    pending_inputs = exclude_issued_days(
        _build_inputs(join_feeds(*stores.feeds()), models), history.read()
    )
    new_forecasts = checkpoint_dataframe(
        explode_forecasts(forecast(pending_inputs, models))
    )
    history.upsert(new_forecasts)
    return new_forecasts


def train_publish_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Train the linear models, publish them to the model store, and issue forecasts with the published models."""
    stores = Stores(spark, data_dir, resolve_output_dir(spark, output_dir))
    trainer = Workshop.open(
        spark, data_dir, stores.folder, TrainingInput(stores_dir=stores.folder)
    )
    models = trainer.publish("linear", least_squares)
    if not models:
        return empty_table(spark, SCHEMAS["forecast_history"])
    feeds = stores.feeds()
    forecasts = checkpoint_dataframe(
        explode_forecasts(
            forecast(_build_inputs_for_date(as_of, feeds, models), models)
        )
    )
    _upsert_forecasts(forecasts, stores.open("forecasts"), feeds, stores.folder)
    return forecasts


def serving_frame(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Return the published models' raw and scaled features for ``as_of``, and report sites with incomplete input."""
    feeds = Stores(spark, data_dir, output_dir).feeds()
    models = read_published_models(spark, data_dir)
    inputs = checkpoint_dataframe(_build_inputs_for_date(as_of, feeds, models))
    _report_missing_series(
        feeds,
        inputs,
        resolve_output_dir(spark, output_dir),
        "sites_with_incomplete_input",
    )
    return explode_features(inputs, models)


def score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    served: ServedModels = ServedModels(),
    stores_dir: str | None = None,
) -> DataFrame:
    """Return the forecasts that the served models would have issued on each day of the history."""
    models = served.load(spark, data_dir)
    return explode_forecasts(
        forecast(
            _build_inputs(Stores(spark, data_dir, stores_dir).read("history"), models),
            models,
        )
    )
