"""Storage of named forecasters as Parquet tables, and loading of the models published for serving."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get, lit, when

from plumecast.domain import POLLUTANTS
from plumecast.models.estimators import (
    DenseNetwork,
    Estimator,
    BoostedTrees,
    estimator_from_arrays,
    add_key_prefix,
    extract_by_prefix,
)
from plumecast.models.forecaster import Forecaster, SharedScalers
from plumecast.operators.features import FeatureSpec
from plumecast.sources.snapshots import Snapshot
from plumecast.sources.tables import read_table

_PARAMETERS_SCHEMA = "name string, shape array<int>, numbers array<double>"


def read_published_models(
    spark: SparkSession, data_dir: str, pollutants: Sequence[str] = POLLUTANTS
) -> list[Forecaster]:
    """Load the published model for each pollutant that has one. ``published_models`` has one row per pollutant."""
    rows = (
        read_table(spark, data_dir, "published_models")
        .where(col("pollutant").isin(list(pollutants)))
        .collect()
    )
    if not rows:
        raise LookupError(f"no model is published for {' or '.join(pollutants)}")
    return [
        _build_forecaster(
            row,
            DenseNetwork(
                tuple(
                    (np.array(layer.weights), np.array(layer.bias))
                    for layer in row.layers
                )
            ),
        )
        for row in sorted(rows, key=lambda row: row.pollutant)
    ]


def read_saved_trees(spark: SparkSession, data_dir: str) -> list[Forecaster]:
    """Load the boosted tree models from ``saved_tree_models``, which has one row per pollutant."""
    rows = read_table(spark, data_dir, "saved_tree_models").collect()
    return [
        _build_forecaster(row, _forest_from_nodes(row.trees, len(row.target_mean)))
        for row in rows
    ]


def read_pretrained_models(spark: SparkSession, data_dir: str) -> list[Forecaster]:
    """Load the published models and the saved tree models."""
    return read_published_models(spark, data_dir) + read_saved_trees(spark, data_dir)


def _build_forecaster(row: Row, estimator: Estimator) -> Forecaster:
    spec = FeatureSpec(
        row.pollutant, days_ahead=len(row.target_mean), inputs=tuple(row.features)
    )
    scalers = SharedScalers(*(np.array(row[name]) for name in SharedScalers._fields))
    return Forecaster(spec, row.model_kind, estimator, scalers)


def _forest_from_nodes(trees: Sequence[Row], n_outputs: int) -> BoostedTrees:
    """Convert trees stored as 1-based node lists to array-backed complete binary trees of equal depth."""

    def traverse(
        tree: dict, node: int = 0, heap_index: int = 0
    ) -> Iterator[tuple[int, int]]:
        yield node, heap_index
        if tree["feature_no"][node]:
            yield from traverse(tree, tree["below"][node] - 1, 2 * heap_index + 1)
            yield from traverse(tree, tree["above"][node] - 1, 2 * heap_index + 2)

    trees_by_output = [
        [tree.asDict() for tree in trees if tree.horizon == output + 1]
        for output in range(n_outputs)
    ]
    max_heap_index = max(
        (
            heap_index
            for ensemble in trees_by_output
            for tree in ensemble
            for _, heap_index in traverse(tree)
        ),
        default=0,
    )
    n_leaves = 1 << (max(max_heap_index, 1) + 1).bit_length() - 1
    shape = (n_outputs, max(map(len, trees_by_output)))
    feature = np.zeros((*shape, n_leaves - 1), np.intp)
    threshold = np.full((*shape, n_leaves - 1), np.inf)
    value = np.zeros((*shape, n_leaves))
    indexed_trees = (
        ((output, i), tree)
        for output, ensemble in enumerate(trees_by_output)
        for i, tree in enumerate(ensemble)
    )
    for tree_index, tree in indexed_trees:
        for node, heap_index in traverse(tree):
            if tree["feature_no"][node]:
                # The stored trees route a value equal to the threshold right, whereas ``BoostedTrees`` routes it left.
                threshold[tree_index][heap_index] = math.nextafter(
                    tree["threshold"][node], -math.inf
                )
                feature[tree_index][heap_index] = tree["feature_no"][node] - 1
            else:
                leftmost_leaf = (
                    heap_index + 1
                    << n_leaves.bit_length() - (heap_index + 1).bit_length()
                ) - n_leaves
                value[tree_index][leftmost_leaf] = tree["leaf_value"][node]
    return BoostedTrees(np.zeros(n_outputs), feature, threshold, value)


@dataclass(frozen=True)
class ModelStore:
    """A directory of named models. Saves are atomic, and the latest save under a name is the current version."""

    spark: SparkSession
    path: str

    def save(self, name: str, model: Forecaster) -> None:
        """Save a forecaster with its scalers and feature order."""
        arrays, tables = add_key_prefix("estimator", model.estimator.to_arrays()), {}
        if isinstance(model.scalers, SharedScalers):
            arrays |= add_key_prefix("scalers", model.scalers._asdict())
        else:
            tables["sites"] = model.scalers
        parameters = pa.table(
            {
                "name": list(arrays),
                "shape": [array.shape for array in arrays.values()],
                "numbers": [
                    array.astype(np.float64).ravel() for array in arrays.values()
                ],
            }
        )
        tables["parameters"] = self.spark.createDataFrame(
            parameters, _PARAMETERS_SCHEMA
        ).coalesce(1)
        self.save_tables(name, model.spec, model.kind, **tables)

    def save_tables(
        self, name: str, spec: FeatureSpec, kind: str, **tables: DataFrame
    ) -> None:
        """Save a model that consists of DataFrames, such as one with per-site weights."""
        snapshot = Snapshot.latest(self.spark, f"{self.path}/{name}")
        version_dir = snapshot.new_folder()
        for table_name, df in tables.items():
            df.write.parquet(f"{snapshot.path}/{version_dir}/{table_name}")
        snapshot.publish_next(
            {
                "folder": version_dir,
                "kind": kind,
                "spec": asdict(spec) | {"inputs": spec.features},
            }
        )

    def load(self, name: str) -> Forecaster:
        """Load the current version of the named forecaster. Raises ``KeyError`` for an unknown name."""
        snapshot = self._current(name)
        parameters = self._read(snapshot, "parameters").toArrow()
        arrays = {
            param_name.as_py(): flat_values.values.to_numpy().reshape(shape.as_py())
            for param_name, shape, flat_values in zip(*parameters.columns, strict=True)
        }
        scaler_arrays = extract_by_prefix("scalers", arrays)
        scalers = (
            SharedScalers(**scaler_arrays)
            if scaler_arrays
            else self._read(snapshot, "sites")
        )
        estimator = estimator_from_arrays(extract_by_prefix("estimator", arrays))
        return Forecaster(
            self._spec(snapshot), snapshot.content["kind"], estimator, scalers
        )

    def load_table(self, name: str, table_name: str) -> tuple[FeatureSpec, DataFrame]:
        """Return a saved model's feature spec and one of its tables."""
        snapshot = self._current(name)
        return self._spec(snapshot), self._read(snapshot, table_name)

    def list_numbers(self, name: str) -> DataFrame:
        """Return one row per weight, bias and shared scaler value of a linear model or neural network.

        Indices are 1-based; an index that does not apply to the parameter's ``kind`` is 0.
        """
        spec, parameters_df = self.load_table(name, "parameters")
        values_df = parameters_df.selectExpr(
            "substring_index(name, '/', -1) AS kind",
            "coalesce(try_cast(split_part(name, '/', 2) AS int), 0) AS layer_no",
            "element_at(shape, -1) AS width",
            "posexplode(numbers) AS (at, stored_value)",
        ).selectExpr(
            "kind",
            "layer_no",
            "CASE WHEN kind = 'weights' THEN int(at div width) + 1 WHEN kind LIKE 'feature%' THEN 0 ELSE at + 1 END"
            " AS output_no",
            "if(kind = 'weights' OR kind LIKE 'feature%', at % width + 1, 0) AS input_no",
            "stored_value",
        )
        feature_name = when(
            col("layer_no") <= 1, get(lit(list(spec.features)), col("input_no") - 1)
        )
        return values_df.select(
            lit(spec.pollutant).alias("pollutant"),
            *values_df.columns[:-1],
            feature_name.alias("feature"),
            "stored_value",
        )

    def _current(self, name: str) -> Snapshot:
        snapshot = Snapshot.latest(self.spark, f"{self.path}/{name}")
        if not snapshot.content:
            raise KeyError(f"there is no model named {name!r} in {self.path}")
        return snapshot

    def _read(self, snapshot: Snapshot, table_name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{snapshot.path}/{snapshot.content['folder']}/{table_name}"
        )

    @staticmethod
    def _spec(snapshot: Snapshot) -> FeatureSpec:
        fields = snapshot.content["spec"]
        return FeatureSpec(**fields | {"inputs": tuple(fields["inputs"])})


@dataclass(frozen=True)
class ServedModels:
    """The models to forecast with: ``model_names`` from the store in ``models_dir``, or by default the published models."""

    models_dir: str | None = None
    model_names: Sequence[str] = ()

    def load(self, spark: SparkSession, data_dir: str) -> list[Forecaster]:
        """Load the selected models, at most one per pollutant."""
        if (self.models_dir is None) != (not self.model_names):
            raise ValueError("models_dir and model_names go together")
        if self.models_dir is None:
            return read_published_models(spark, data_dir)
        models = [
            ModelStore(spark, self.models_dir).load(name) for name in self.model_names
        ]
        if len({model.spec.pollutant for model in models}) < len(models):
            raise ValueError("name only one model per pollutant")
        return models
