"""Model selection: compare models and feature settings on the holdout years to decide which to serve."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plumecast.domain import POLLUTANTS, SITE_SERIES_KEY
from plumecast.models import backtest
from plumecast.models.forecaster import Forecaster, predict_holdout_pairs
from plumecast.models.site_examples import shared_examples, site_examples
from plumecast.models.training_set import TrainingSet
from plumecast.operators import accuracy
from plumecast.operators.features import (
    TEST,
    VALIDATION,
    FeatureSpec,
    build_example_calendar,
)
from plumecast.plans.training import Workshop, least_squares
from plumecast.runtime import run_concurrently, resolve_output_dir
from plumecast.sources.exports import write_parquet
from plumecast.sources.model_store import ModelStore, read_pretrained_models
from plumecast.sources.run_log import Run, RunLog, utc_now
from plumecast.sources.stores import Stores
from plumecast.sources.training_input import TrainingInput

# Number of lags, moving average window and forecast horizon, all in days.
FEATURE_SETTINGS = ("7,7,3", "3,14,1", "14,28,5")

_SETTING_NAMES = ("lag_days", "sma_days", "days_ahead")


def compare_feature_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pollutants: Sequence[str] = POLLUTANTS,
    settings: Sequence[str] = FEATURE_SETTINGS,
    stores_dir: str | None = None,
) -> DataFrame:
    """Fit the linear model for each feature setting and return each site's validation and test RMSE.

    Settings use the format ``lag_days,sma_days,days_ahead``. Models are saved and logged as e.g. ``linear_7_7_3_NO2``.
    """
    specs = [
        FeatureSpec(pollutant, *map(int, setting.split(",")))
        for setting in settings
        for pollutant in pollutants
    ]
    trainer = Workshop(
        Stores(spark, data_dir, stores_dir).read("history"),
        list(dict.fromkeys(specs)),
        output_dir,
    )

    def fit_and_score(dataset: TrainingSet) -> DataFrame:
        setting = {name: getattr(dataset.spec, name) for name in _SETTING_NAMES}
        kind = "_".join(["linear", *map(str, setting.values())])
        fit_result = least_squares(dataset)
        pairs_df = dataset.pairs(
            trainer.save(kind, dataset, fit_result.estimator).estimator,
            VALIDATION,
            TEST,
        )
        metrics_df = accuracy.compute_metrics(
            pairs_df, [*SITE_SERIES_KEY, "split", "horizon"]
        )
        metrics_df = write_parquet(
            metrics_df.join(dataset.scalers.select("site_id", "n_train"), "site_id"),
            f"{trainer.output_dir}/reports/holdout_scores/{kind}_{dataset.spec.pollutant}",
        )
        trainer.note_run(
            kind, dataset, fit_result, metrics_df.where(col("split") == TEST)
        )
        constants = {
            name: lit(value)
            for name, value in (
                setting | {"n_features": len(dataset.spec.features)}
            ).items()
        }
        per_horizon_df = accuracy.summarize_holdout_metrics(
            metrics_df, [*SITE_SERIES_KEY, "horizon", "n_train"]
        )
        return per_horizon_df.drop("test_smape").withColumns(constants)

    schema = (
        "pollutant string, lag_days int, sma_days int, days_ahead int, site_id bigint, horizon int, n_features int, "
        "n_train bigint, val_rmse double, test_rmse double"
    )
    return trainer.gather(fit_and_score, schema)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: TrainingInput = TrainingInput(),
    pollutants: Sequence[str] = POLLUTANTS,
    min_known_rows: int = backtest.MIN_TRAINING_ROWS,
) -> DataFrame:
    """Backtest the linear model with yearly retraining, scoring each site and year against a persistence baseline.

    Each year's model and scalers are fit only on rows whose target dates all precede that year. A site is included
    once it has ``min_known_rows`` such rows, and remains in the training data after its own history has ended.
    """
    history_df = source.history(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)

    def run_backtest(spec: FeatureSpec) -> DataFrame:
        with site_examples(
            build_example_calendar(history_df, spec, hold_out=False), spec
        ) as examples:
            models = backtest.fit_yearly_models(examples, min_known_rows)
            forecasts_df = backtest.forecast_years(examples, models, min_known_rows)
            pairs_df = accuracy.explode_horizon_pairs(
                forecasts_df, keep=["test_year", "n_train", "same_day"]
            )
            metrics_df = accuracy.compute_metrics_vs_persistence(
                pairs_df, [*SITE_SERIES_KEY, "test_year", "horizon", "n_train"]
            )
            return write_parquet(
                metrics_df, f"{base_dir}/reports/backtest_{spec.pollutant}"
            )

    backtests = [
        partial(run_backtest, source.spec(pollutant))
        for pollutant in dict.fromkeys(pollutants)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, backtests))


def select_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    model_names: Sequence[str] = (),
    stores_dir: str | None = None,
) -> DataFrame:
    """Evaluate saved models on each site's holdout years and select the best per pollutant by validation score.

    Candidates are ``model_names`` in the store at ``models_dir``, which defaults to the store under ``output_dir``. If
    no names are given, the models in ``published_models`` and ``saved_tree_models`` are first saved there as
    ``<kind>_<pollutant>``. Test metrics are written to the run log and never affect the selection, which is recorded
    in ``reports/chosen_models``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    started_at = utc_now()
    store = ModelStore(spark, models_dir or f"{base_dir}/models")
    if not model_names:
        pretrained = {
            f"{model.kind}_{model.spec.pollutant}": model
            for model in read_pretrained_models(spark, data_dir)
        }
        run_concurrently(
            spark,
            [partial(store.save, name, model) for name, model in pretrained.items()],
        )
        model_names = list(pretrained)
    loaded_models = run_concurrently(
        spark, [partial(store.load, name) for name in model_names]
    )
    models = dict(zip(model_names, loaded_models, strict=True))

    history_df = Stores(spark, data_dir, stores_dir).read("history")
    metrics_df = _compute_holdout_metrics(
        history_df, models, f"{base_dir}/reports/candidate_scores"
    )
    test_metrics = accuracy.pool_metrics(
        metrics_df.where(col("split") == TEST), ["model_name", "horizon"]
    ).collect()
    runs = [
        Run(
            name,
            started_at,
            {"kind": model.kind},
            accuracy.build_metrics_dict(model_metrics),
        )
        for name, model in models.items()
        if (model_metrics := [row for row in test_metrics if row.model_name == name])
    ]
    RunLog(spark, f"{base_dir}/runs").record(runs)

    ranking_df = write_parquet(
        accuracy.rank_models(metrics_df), f"{base_dir}/reports/model_ranking"
    )
    chosen_df = (
        ranking_df.where("is_chosen").select("pollutant", "model_name").distinct()
    )
    write_parquet(chosen_df, f"{base_dir}/reports/chosen_models")
    return ranking_df


def _compute_holdout_metrics(
    history_df: DataFrame, models: Mapping[str, Forecaster], path: str
) -> DataFrame:
    """Compute metrics per model, site, split and horizon. All models' examples derive from the same stored daily rows."""
    specs = list(dict.fromkeys(model.spec for model in models.values()))
    with shared_examples(
        build_example_calendar(history_df, *specs), specs
    ) as example_sets:
        holdout_by_spec = {
            examples.spec: examples.of(VALIDATION, TEST) for examples in example_sets
        }
        pair_dfs = [
            predict_holdout_pairs(
                holdout_by_spec[model.spec], [model], keep=["split"]
            ).withColumn("model_name", lit(name))
            for name, model in models.items()
        ]
        group_keys = ["model_name", *SITE_SERIES_KEY, "split", "horizon"]
        return write_parquet(
            accuracy.compute_metrics(
                reduce(DataFrame.unionByName, pair_dfs), group_keys
            ),
            path,
        )
