"""Accuracy monitoring for production forecasts, and evaluation of the served models on holdout data.

``stores_dir`` is the output directory of the daily run. ``served`` selects saved models instead of the published ones.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from plumecast.domain import SITE_SERIES_KEY
from plumecast.models.forecaster import predict_holdout_pairs
from plumecast.operators import accuracy
from plumecast.operators.columns import unpivot_pollutants
from plumecast.operators.combine import join_feeds
from plumecast.operators.features import TEST, build_examples
from plumecast.operators.filters import filter_trailing_days
from plumecast.operators.forecasts import filter_by_horizon
from plumecast.operators.statistics import compute_drift
from plumecast.plans import REPORT_DAY
from plumecast.sources.model_store import ServedModels
from plumecast.sources.stores import Stores


def _read_forecast_pairs(stores: Stores) -> DataFrame:
    return accuracy.join_actuals(
        stores.read("forecasts"), unpivot_pollutants(stores.read("pollution"))
    )


def monitor_accuracy(
    spark: SparkSession, data_dir: str, *, stores_dir: str | None = None
) -> DataFrame:
    """Compute RMSE and SMAPE of the issued forecasts per site, pollutant and horizon."""
    return accuracy.compute_percent_metrics(
        _read_forecast_pairs(Stores(spark, data_dir, stores_dir))
    )


def monitor_totals(
    spark: SparkSession, data_dir: str, *, stores_dir: str | None = None
) -> DataFrame:
    """Compute RMSE and SMAPE of the issued forecasts per site and pollutant, averaged over the horizons."""
    return accuracy.average_over_horizons(
        monitor_accuracy(spark, data_dir, stores_dir=stores_dir)
    ).drop("n_pairs")


def forecasts_at_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 1,
    stores_dir: str | None = None
) -> DataFrame:
    """Return all forecasts issued exactly ``horizon`` days before their target date."""
    return filter_by_horizon(
        Stores(spark, data_dir, stores_dir).read("forecasts"), horizon, horizon
    )


def forecasts_vs_actuals(
    spark: SparkSession, data_dir: str, *, stores_dir: str | None = None
) -> DataFrame:
    """Return each daily observation with its one-, two- and three-day-ahead forecasts."""
    return accuracy.pivot_horizons(
        _read_forecast_pairs(Stores(spark, data_dir, stores_dir))
    )


def forecast_band_agreement(
    spark: SparkSession, data_dir: str, *, stores_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of forecast and observed severity bands across all sites."""
    return accuracy.compute_band_confusion_matrix(
        _read_forecast_pairs(Stores(spark, data_dir, stores_dir))
    )


def live_input_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    stores_dir: str | None = None
) -> DataFrame:
    """Measure drift in each site's last eight days of model input against historical data for the same month."""
    stores = Stores(spark, data_dir, stores_dir)
    live_df = join_feeds(
        *(filter_trailing_days(feed_df, as_of) for feed_df in stores.feeds())
    )
    return compute_drift(
        live_df, stores.read("history").where(month("obs_date") == as_of.month)
    )


def holdout_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    served: ServedModels = ServedModels(),
    stores_dir: str | None = None
) -> DataFrame:
    """Return the served models' forecasts for each site's test year, paired with the actual values."""
    models = served.load(spark, data_dir)
    history_df = Stores(spark, data_dir, stores_dir).read("history")
    return predict_holdout_pairs(
        build_examples(history_df, [model.spec for model in models], [TEST]), models
    )


def holdout_horizon_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    served: ServedModels = ServedModels(),
    stores_dir: str | None = None
) -> DataFrame:
    """Compute per-horizon RMSE and SMAPE of the served models on each site's test year."""
    pairs_df = holdout_forecasts(spark, data_dir, served=served, stores_dir=stores_dir)
    return accuracy.compute_metrics(pairs_df, [*SITE_SERIES_KEY, "horizon"]).drop(
        "n_pairs"
    )


def holdout_overall_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    served: ServedModels = ServedModels(),
    stores_dir: str | None = None
) -> DataFrame:
    """Compute overall test metrics for each served model across all sites and horizons."""
    return accuracy.compute_overall_metrics(
        holdout_forecasts(spark, data_dir, served=served, stores_dir=stores_dir)
    )
