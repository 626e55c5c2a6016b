"""Forecast accuracy metrics. *Pairs* are rows with ``horizon``, ``predicted`` and ``actual`` columns."""

import math
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    col,
    count,
    expr,
    posexplode_outer,
    row_number,
    sqrt,
    when,
)

from plumecast.domain import FORECAST_HORIZON_DAYS, SITE_SERIES_KEY
from plumecast.functions import alias_columns
from plumecast.functions.errors import mean_squared_error, rmse, smape
from plumecast.functions.limits import get_pollutant_limit, severity_band
from plumecast.operators.features import TEST, VALIDATION
from plumecast.operators.forecasts import filter_by_horizon
from plumecast.operators.series import day_range_window, with_moving_average


def join_actuals(history_df: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Join each forecast to the ``concentration`` observed on its target date. Either value may be null."""
    actuals_df = observed_df.selectExpr(
        *SITE_SERIES_KEY, "obs_date AS target_date", "concentration AS actual"
    )
    forecasts_df = filter_by_horizon(history_df).withColumnRenamed(
        "prediction_value", "predicted"
    )
    return forecasts_df.join(actuals_df, [*SITE_SERIES_KEY, "target_date"])


def explode_horizon_pairs(
    predictions_df: DataFrame, keep: Sequence[str] = (), **extra_arrays: str
) -> DataFrame:
    """Explode ``actuals``, ``outputs`` and any extra array columns into one pair per day and horizon."""
    array_columns = {"predicted": "outputs", **extra_arrays}
    return predictions_df.select(
        "*", posexplode_outer("actuals").alias("at", "actual")
    ).selectExpr(
        *SITE_SERIES_KEY,
        "obs_date",
        "at + 1 AS horizon",
        "actual",
        *[
            f"{array_column}[at] AS {alias}"
            for alias, array_column in array_columns.items()
        ],
        *keep,
    )


def build_baseline_pairs(
    daily_df: DataFrame, window_days: int = 7, days_ahead: int = FORECAST_HORIZON_DAYS
) -> DataFrame:
    """Build pairs for a baseline that predicts the trailing ``window_days`` moving average at every horizon."""
    actual_cols = [
        F.max("concentration").over(day_range_window(h, h, SITE_SERIES_KEY))
        for h in range(1, days_ahead + 1)
    ]
    averaged_df = with_moving_average(
        daily_df, ["concentration"], window_days, SITE_SERIES_KEY, by_days=True
    )
    outputs_col = array_repeat(f"concentration_sma_{window_days}", days_ahead)
    return explode_horizon_pairs(
        averaged_df.withColumns(
            {"actuals": array(*actual_cols), "outputs": outputs_col}
        )
    )


def _filter_complete_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.where("predicted IS NOT NULL AND actual IS NOT NULL")


def compute_metrics(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, RMSE and SMAPE (as a fraction) per group, over pairs where both values are non-null."""
    return compute_partial_metrics(_filter_complete_pairs(pairs_df), keys)


def compute_partial_metrics(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``compute_metrics``, but keep groups with no complete pairs so that they can overwrite stored rows."""
    n_pairs = count(col("predicted") - col("actual")).alias("n_pairs")
    return pairs_df.groupBy(*keys).agg(
        n_pairs, rmse().alias("rmse"), smape().alias("smape")
    )


def compute_metrics_vs_persistence(
    pairs_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute metrics per group, plus the RMSE of the ``same_day`` persistence baseline. Expects complete pairs."""
    metric_exprs = {
        "n_test": count("*"),
        "rmse": rmse(),
        "smape": smape(),
        "persistence_rmse": rmse("same_day"),
    }
    return pairs_df.groupBy(*keys).agg(*alias_columns(metric_exprs))


def _convert_smape_to_percent(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn("smape_pct", col("smape") * 100).drop("smape")


def compute_percent_metrics(
    pairs_df: DataFrame, keys: Sequence[str] = (*SITE_SERIES_KEY, "horizon")
) -> DataFrame:
    """Like ``compute_metrics``, but with SMAPE as a percentage, as shown in monitoring."""
    return _convert_smape_to_percent(compute_metrics(pairs_df, keys))


def average_over_horizons(
    horizon_metrics_df: DataFrame, keys: Sequence[str] = SITE_SERIES_KEY
) -> DataFrame:
    """Average the output of ``compute_percent_metrics`` over horizons, without weighting by pair count."""
    return horizon_metrics_df.groupBy(*keys).agg(
        count("*").alias("n_horizons"),
        F.sum("n_pairs").alias("n_pairs"),
        avg("rmse").alias("rmse"),
        avg("smape_pct").alias("smape_pct"),
    )


def _pooled_metric_exprs(split: str | None = None) -> dict[str, Column]:
    """Return aggregates that pool ``compute_metrics`` rows weighted by pair count, optionally for a single split."""
    n_pairs = (
        col("n_pairs") if split is None else when(col("split") == split, col("n_pairs"))
    )
    return {
        "rmse": sqrt(F.sum(n_pairs * col("rmse") ** 2) / F.sum(n_pairs)),
        "smape": F.sum(n_pairs * col("smape")) / F.sum(n_pairs),
    }


def pool_metrics(partial_metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the output of ``compute_metrics`` into the RMSE and SMAPE of coarser groups."""
    return partial_metrics_df.groupBy(*keys).agg(*alias_columns(_pooled_metric_exprs()))


def pool_percent_metrics(
    partial_metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Roll up the output of ``compute_partial_metrics`` into coarser groups, with SMAPE as a percentage."""
    grouped = partial_metrics_df.where(col("n_pairs") > 0).groupBy(*keys)
    return _convert_smape_to_percent(
        grouped.agg(
            F.sum("n_pairs").alias("n_pairs"), *alias_columns(_pooled_metric_exprs())
        )
    )


def build_metrics_dict(horizon_rows: Sequence[Row]) -> dict[str, float]:
    """Return a run's overall and per-horizon metrics by name. Expects one row per horizon, with equal pair counts."""
    return {
        "rmse": math.sqrt(fmean(row.rmse**2 for row in horizon_rows)),
        "smape": fmean(row.smape for row in horizon_rows),
        **{
            f"{metric}_day_{row.horizon}": row[metric]
            for row in horizon_rows
            for metric in ("rmse", "smape")
        },
    }


def summarize_holdout_metrics(
    split_metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pool validation and test metrics into separate columns, from metrics whose grouping keys include ``split``."""
    val_exprs = _pooled_metric_exprs(VALIDATION)
    test_exprs = _pooled_metric_exprs(TEST)
    summary_exprs = {
        "val_rmse": val_exprs["rmse"],
        "test_rmse": test_exprs["rmse"],
        "test_smape": test_exprs["smape"],
    }
    return split_metrics_df.groupBy(*keys).agg(*alias_columns(summary_exprs))


def rank_models(split_metrics_df: DataFrame) -> DataFrame:
    """Return holdout metrics per ``model_name`` and site, flagging the lowest validation RMSE per site and overall.

    Models are ranked within each pollutant, with ties broken by ascending model name.
    """

    def is_best(metric: str, *partition_keys: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*partition_keys).orderBy(metric, "model_name")
            )
            == 1
        )

    overall_df = (
        split_metrics_df.groupBy("model_name", "pollutant")
        .agg(_pooled_metric_exprs(VALIDATION)["rmse"].alias("overall_val_rmse"))
        .select(
            "model_name",
            "overall_val_rmse",
            is_best("overall_val_rmse", "pollutant").alias("is_chosen"),
        )
    )
    per_site_df = summarize_holdout_metrics(
        split_metrics_df, ["model_name", *SITE_SERIES_KEY]
    )
    flagged_df = per_site_df.withColumn(
        "best_at_site", is_best("val_rmse", *SITE_SERIES_KEY)
    )
    # Safe to broadcast: overall_df has only one row per model.
    joined_df = flagged_df.join(broadcast(overall_df), "model_name")
    return joined_df.select(
        *per_site_df.columns, "overall_val_rmse", "best_at_site", "is_chosen"
    )


def compute_overall_metrics(pairs_df: DataFrame) -> DataFrame:
    """Compute metrics per pollutant across all sites and horizons. Pairs must cover every horizon of every day.

    ``rmse_pooled`` is the square root of the mean MSE; ``rmse_mean`` averages the per-horizon RMSE and is never larger.
    """
    per_site_df = pairs_df.groupBy(*SITE_SERIES_KEY, "horizon").agg(
        count("*").alias("n"), mean_squared_error().alias("mse"), smape().alias("smape")
    )
    per_horizon_df = per_site_df.groupBy("pollutant", "horizon").agg(
        count("*").alias("n_sites"),
        F.sum("n").alias("n_rows"),
        expr("sum(n * mse) / sum(n) AS mse"),
        expr("sum(n * smape) / sum(n) AS smape"),
    )
    return per_horizon_df.groupBy("pollutant").agg(
        F.max("n_sites").alias("n_sites"),
        F.max("n_rows").alias("n_rows"),
        sqrt(avg("mse")).alias("rmse_pooled"),
        avg(sqrt("mse")).alias("rmse_mean"),
        avg("smape").alias("smape"),
    )


def pivot_horizons(
    pairs_df: DataFrame, days_ahead: int = FORECAST_HORIZON_DAYS
) -> DataFrame:
    """Pivot to one row per series and target date, with forecast and error columns for each horizon."""
    horizons = range(1, days_ahead + 1)
    forecast_cols = [
        F.max(when(col("horizon") == h, col("predicted"))).alias(f"forecast_{h}")
        for h in horizons
    ]
    pivoted_df = pairs_df.groupBy(*SITE_SERIES_KEY, "target_date").agg(
        F.max("actual").alias("actual"), *forecast_cols
    )
    return pivoted_df.withColumns(
        {f"error_{h}": col(f"forecast_{h}") - col("actual") for h in horizons}
    )


def compute_band_confusion_matrix(pairs_df: DataFrame) -> DataFrame:
    """Compute the severity band confusion matrix per pollutant and horizon, with shares normalized by actual band."""
    limit = get_pollutant_limit()
    grouped = _filter_complete_pairs(pairs_df).groupBy(
        "pollutant",
        "horizon",
        severity_band("actual", limit).alias("actual_band"),
        severity_band("predicted", limit).alias("forecast_band"),
    )
    actual_band_total = F.sum("n_pairs").over(
        Window.partitionBy("pollutant", "horizon", "actual_band")
    )
    return grouped.agg(count("*").alias("n_pairs")).withColumn(
        "share_of_actual", col("n_pairs") / actual_band_total
    )
