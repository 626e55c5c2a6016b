"""Forecaster (an estimator with its feature spec and fitted scalers) and batch inference."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    map_from_entries,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from plumecast.domain import SITE_SERIES_KEY
from plumecast.models.blocks import as_arrays, as_matrix
from plumecast.models.estimators import Estimator
from plumecast.models.site_examples import SiteData, SiteExamples
from plumecast.operators.accuracy import explode_horizon_pairs
from plumecast.operators.features import FeatureSpec
from plumecast.operators.scaling import SCALER_COLUMNS, standardize, unstandardize
from plumecast.runtime import distribute_package

type Predictor = Callable[[np.ndarray], np.ndarray]


class SharedScalers(NamedTuple):
    """Feature and target scalers shared by all sites."""

    feature_mean: np.ndarray
    feature_scale: np.ndarray
    target_mean: np.ndarray
    target_scale: np.ndarray

    def scale_features(self, x: np.ndarray) -> np.ndarray:
        """Standardize features to z-scores."""
        return (x - self.feature_mean) / self.feature_scale

    def scale_targets(self, y: np.ndarray) -> np.ndarray:
        """Standardize targets to z-scores."""
        return (y - self.target_mean) / self.target_scale

    def forecast(self, estimator: Estimator, x: np.ndarray) -> np.ndarray:
        """Run an estimator on unscaled features and return its outputs in original units."""
        return (
            estimator.predict(self.scale_features(x)) * self.target_scale
            + self.target_mean
        )


@dataclass(frozen=True)
class Forecaster:
    """Model for one pollutant. Scalers are either shared or a distributed DataFrame with one row per site."""

    spec: FeatureSpec
    kind: str
    estimator: Estimator
    scalers: SharedScalers | DataFrame


def predict(df: DataFrame, predictors: Mapping[str, Predictor]) -> DataFrame:
    """Replace ``features`` with ``outputs`` by running the predictor for each row's ``pollutant`` on Arrow batches."""
    distribute_package(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != "features"]

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pollutant, predictor in predictors.items():
                pollutant_batch = batch.filter(pc.equal(batch["pollutant"], pollutant))
                if pollutant_batch.num_rows:
                    outputs = as_arrays(
                        predictor(as_matrix(pollutant_batch["features"]))
                    )
                    yield pollutant_batch.drop_columns("features").append_column(
                        "outputs", outputs
                    )

    return df.mapInArrow(
        predict_batches,
        StructType(
            [*passthrough_fields, StructField("outputs", ArrayType(DoubleType()))]
        ),
    )


def forecast(inputs_df: DataFrame, models: Sequence[Forecaster]) -> DataFrame:
    """Replace unscaled ``features`` with ``outputs`` in original units, using each pollutant's model.

    A model with per-site scalers returns no rows for sites it was not trained on.
    """
    shared_models = [
        model for model in models if isinstance(model.scalers, SharedScalers)
    ]
    per_site_models = [
        model for model in models if isinstance(model.scalers, DataFrame)
    ]
    forecast_dfs = []
    if shared_models:
        forecast_dfs.append(
            predict(
                inputs_df,
                {
                    m.spec.pollutant: partial(m.scalers.forecast, m.estimator)
                    for m in shared_models
                },
            )
        )
    if per_site_models:
        scalers_df = reduce(
            DataFrame.union,
            [
                model.scalers.select(*SITE_SERIES_KEY, *SCALER_COLUMNS)
                for model in per_site_models
            ],
        )
        scaled_df = _join_scalers(inputs_df, scalers_df).withColumn(
            "features", standardize("features", "feature")
        )
        predictors = {
            model.spec.pollutant: model.estimator.predict for model in per_site_models
        }
        predictions_df = predict(
            scaled_df.drop("feature_mean", "feature_scale"), predictors
        )
        forecast_dfs.append(
            predictions_df.withColumn(
                "outputs", unstandardize("outputs", "target")
            ).drop(*SCALER_COLUMNS)
        )
    return reduce(DataFrame.unionByName, forecast_dfs)


def _join_scalers(inputs_df: DataFrame, scalers_df: DataFrame) -> DataFrame:
    """Join the scalers on ``site_id`` only.

    The inputs are partitioned by site, so adding ``pollutant`` to the join key would shuffle them.
    """
    scalers_by_pollutant = map_from_entries(
        collect_list(struct("pollutant", struct(*SCALER_COLUMNS)))
    )
    joined_df = inputs_df.join(
        scalers_df.groupBy("site_id").agg(scalers_by_pollutant.alias("scalers")),
        "site_id",
    )
    with_scalers_df = joined_df.withColumn("own", col("scalers")[col("pollutant")])
    return with_scalers_df.where(col("own").isNotNull()).select(
        *inputs_df.columns, "own.*"
    )


def standardize_examples(
    examples: DataFrame | SiteExamples, model: Forecaster
) -> DataFrame:
    """Standardize the ``features`` and ``targets`` of unscaled examples with the model's scalers."""
    if isinstance(examples, SiteExamples):
        output_ddl = "obs_date date, features array<double>, targets array<double>"
        return examples.per_scaled_site(
            _build_scaled_vectors, output_ddl, model.scalers
        )
    if isinstance(model.scalers, SharedScalers):
        literals = {
            name: lit(json.dumps(array.tolist()))
            for name, array in model.scalers._asdict().items()
        }
        with_scalers_df = examples.withColumns(
            {
                name: from_json(json_col, "array<double>")
                for name, json_col in literals.items()
            }
        )
    else:
        with_scalers_df = _join_scalers(examples, model.scalers)
    scaled_cols = {
        "features": standardize("features", "feature"),
        "targets": standardize("targets", "target"),
    }
    return with_scalers_df.withColumns(scaled_cols).drop(*SCALER_COLUMNS)


def _build_scaled_vectors(site: SiteData) -> dict[str, np.ndarray | pa.Array]:
    features, targets = map(as_arrays, site.scaled())
    return {"obs_date": site.day, "features": features, "targets": targets}


def predict_holdout_pairs(
    examples: DataFrame | SiteExamples,
    models: Sequence[Forecaster],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Forecast unscaled examples and return the ``predicted`` and ``actual`` values for each horizon.

    ``SiteExamples`` are forecast within their existing partitions and must have the same spec as the models.
    """
    if isinstance(examples, SiteExamples):
        forecast_dfs = [
            examples.forecasts(model.estimator.predict, model.scalers)
            for model in models
        ]
        return explode_horizon_pairs(reduce(DataFrame.union, forecast_dfs), keep)
    inputs_df = examples.selectExpr(
        *SITE_SERIES_KEY, "obs_date", "features", "targets AS actuals", *keep
    )
    return explode_horizon_pairs(forecast(inputs_df, models), keep)


def explode_features(inputs_df: DataFrame, models: Sequence[Forecaster]) -> DataFrame:
    """Explode ``features`` into one row per feature with its raw and scaled value. Requires shared scalers."""
    feature_stats = {
        model.spec.pollutant: [
            {"feature": name, "mean": mean, "scale": scale}
            for name, mean, scale in zip(
                model.spec.features, *model.scalers[:2], strict=True
            )
        ]
        for model in models
    }
    schema = "map<string, array<struct<feature: string, mean: double, scale: double>>>"
    stats_col = from_json(lit(json.dumps(feature_stats)), schema)[col("pollutant")][
        col("at")
    ]
    return inputs_df.select(
        *SITE_SERIES_KEY, posexplode_outer("features").alias("at", "raw_value")
    ).select(
        *SITE_SERIES_KEY,
        (col("at") + 1).alias("feature_no"),
        stats_col["feature"].alias("feature"),
        "raw_value",
        ((col("raw_value") - stats_col["mean"]) / stats_col["scale"]).alias(
            "scaled_value"
        ),
    )
