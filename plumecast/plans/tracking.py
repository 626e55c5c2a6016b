"""Experiment tracking for models and their training runs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from plumecast.models.forecaster import Forecaster
from plumecast.operators.runs import PATIENCE, search_winners, with_stopping_point
from plumecast.runtime import run_concurrently, resolve_output_dir
from plumecast.sources.model_store import ModelStore, read_published_models
from plumecast.sources.run_log import RunLog, from_tracking_table
from plumecast.sources.tables import read_table


def model_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each published model under its pollutant name, and return all parameters read back from the store."""
    store = ModelStore(spark, f"{resolve_output_dir(spark, output_dir)}/models")

    def save_and_read_params(model: Forecaster) -> DataFrame:
        store.save(model.spec.pollutant, model)
        return store.list_numbers(model.spec.pollutant)

    models = read_published_models(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(save_and_read_params, model) for model in models]
        ),
    )


def run_log_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the tracked training runs to the run log, and return all logged metrics and losses."""
    run_log = RunLog(spark, f"{resolve_output_dir(spark, output_dir)}/runs")
    run_log.append(from_tracking_table(read_table(spark, data_dir, "training_runs")))
    return run_log.metrics()


def early_stopping_points(
    spark: SparkSession, data_dir: str, *, patience: int = PATIENCE
) -> DataFrame:
    """Simulate early stopping for each tracked run and return its stopping epoch and best epoch."""
    runs_df = with_stopping_point(
        read_table(spark, data_dir, "training_runs"), patience
    )
    return runs_df.select(
        "run_id",
        "stop_epoch",
        "stopped_early",
        "best_epoch",
        "best_val_loss",
        "best_train_loss",
    )


def best_trial_per_search(
    spark: SparkSession, data_dir: str, *, patience: int = PATIENCE
) -> DataFrame:
    """Return the best run of each tracked hyperparameter search, by validation loss under early stopping."""
    return search_winners(read_table(spark, data_dir, "training_runs"), patience)
