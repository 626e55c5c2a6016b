"""Tests for feature engineering, dataset splits and scalers."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from plumecast.domain import MEASUREMENT_COLUMNS, POLLUTANTS
from plumecast.operators import scaling
from plumecast.operators.features import (
    TRAIN,
    FeatureSpec,
    get_required_dates,
    build_examples,
    build_model_inputs,
    summarize_splits,
)
from plumecast.plans.features import fit_scalers
from plumecast.sources.exports import read_parquet
from plumecast.sources.model_store import read_published_models
from plumecast.sources.tables import read_table
from tests.support import table, collect_sorted_tuples

SPECS = [FeatureSpec(pollutant) for pollutant in POLLUTANTS]
START = date(2019, 1, 1)


def history(spark, *days_per_site):
    """Build a daily history from each site's day offsets. On day ``t``, measurement column ``m`` is ``t + 10,000 * m``."""
    rows = [
        (
            site_id,
            START + timedelta(day),
            *(day + 10_000 * m for m in range(len(MEASUREMENT_COLUMNS))),
        )
        for site_id, days in enumerate(days_per_site)
        for day in days
    ]
    return table(spark, "daily_history", *rows)


def test_feature_order_matches_published_models(spark, small_dir):
    assert [len(spec.features) for spec in SPECS] == [103, 87]
    assert [
        model.spec.features for model in read_published_models(spark, small_dir)
    ] == [spec.features for spec in SPECS]


def test_rejects_unknown_pollutants_and_features():
    with pytest.raises(ValueError, match="PM10"):
        FeatureSpec("PM10")
    with pytest.raises(ValueError, match="pressure_lag_1"):
        FeatureSpec("O3", inputs=("o3", "pressure_lag_1"))


def test_serving_features_from_required_dates_match_training_features(spark):
    spec = FeatureSpec("NO2", validation_rows=1, test_rows=1)
    day = 390
    as_of = START + timedelta(day)
    history_df = history(spark, range(400))
    (training_row,) = (
        build_examples(history_df, [spec]).where(col("obs_date") == as_of).collect()
    )
    (serving_row,) = build_model_inputs(
        history_df.where(col("obs_date").isin(get_required_dates([spec], as_of))),
        [spec],
    ).collect()
    assert serving_row.features == training_row.features
    assert training_row.targets == [day + 1, day + 2, day + 3]
    expected = {
        "no2_lag_7": day - 7,
        "o3_sma_7": 10_000 + day - 3,
        "no2_last_year": day - 365,
        "no2_last_year_1_days_before": day - 366,
        "o3_last_year_7_days_before": 10_000 + day - 372,
        "no2_last_year_3_days_after": day - 362,
    }
    assert (
        expected.items()
        <= dict(zip(spec.features, serving_row.features, strict=True)).items()
    )


def test_offsets_use_calendar_days_across_gaps(spark):
    rng = np.random.default_rng(3)
    days = {day for day in range(1200) if rng.random() < 0.8 and not 500 < day < 530}
    offsets = {"no2_last_year_7_days_before": 372, "no2_lag_5": 5, "no2_last_year": 365}
    spec = FeatureSpec("NO2", validation_rows=0, test_rows=0, inputs=tuple(offsets))
    expected = [
        (
            START + timedelta(day),
            [day - lag for lag in offsets.values()],
            [day + 1, day + 2, day + 3],
        )
        for day in sorted(days)
        if days.issuperset(day - lag for lag in [*offsets.values(), -1, -2, -3])
    ]
    assert (
        collect_sorted_tuples(
            build_examples(history(spark, days), [spec]),
            "obs_date",
            "features",
            "targets",
        )
        == expected
    )


def test_site_requires_at_least_one_training_row(spark):
    summary_df = summarize_splits(
        history(spark, range(375 + 730), range(375 + 731)), [FeatureSpec("NO2")]
    )
    assert collect_sorted_tuples(
        summary_df, "n_complete", "accepted", "n_train", "test_start"
    ) == [
        (730, False, 0, None),
        (731, True, 1, START + timedelta(372 + 366)),
    ]


def test_scalers_use_population_stddev_and_unit_scale_for_constants(spark):
    schema = "site_id int, pollutant string, split string, features array<double>, targets array<double>"
    train_rows = [(1, "O3", TRAIN, [1, 0.1], [10]), (1, "O3", TRAIN, [3, 0.1], [20])]
    examples_df = table(spark, schema, *train_rows, (1, "O3", "test", [9, 0.1], [0]))
    scalers_df = scaling.fit_scalers(examples_df)
    assert collect_sorted_tuples(scalers_df, *scaling.SCALER_COLUMNS) == [
        ([2, 0.1], [1, 1], [15], [5])
    ]
    scaled_rows = collect_sorted_tuples(
        scaling.scale_examples(examples_df), "features", "targets"
    )
    assert scaled_rows == [([-1, 0], [-1]), ([1, 0], [1]), ([7, 0], [-3])]


def test_holdout_data_does_not_leak_into_scalers(spark):
    spec = FeatureSpec("O3", validation_rows=5, test_rows=5)
    history_df = history(spark, range(400))
    modified_df = history_df.withColumn("o3", expr("if(no2 >= 391, -o3, o3)"))
    before, after = (
        scaling.fit_scalers(build_examples(df, [spec])).collect()
        for df in (history_df, modified_df)
    )
    assert before == after != []


def test_stored_scalers_invert_scaling(spark, small_dir, tmp_path):
    scaler_params_df = fit_scalers(spark, small_dir, str(tmp_path))
    targets = {
        name
        for (name,) in collect_sorted_tuples(
            scaler_params_df.where("kind = 'target'"), "column_name"
        )
    }
    assert targets == {name for spec in SPECS for name in spec.targets}
    examples_df = build_examples(
        read_table(spark, small_dir, "daily_history"), SPECS[:1]
    ).withColumn("raw", col("features"))
    stored_scalers_df = read_parquet(spark, str(tmp_path / "scalers"))
    scaled_df = (
        scaling.scale_examples(examples_df)
        .drop(*scaling.SCALER_COLUMNS)
        .join(stored_scalers_df, ["site_id", "pollutant"])
    )
    restored, raw = zip(
        *scaled_df.select(
            scaling.unstandardize("features", "feature"), "raw"
        ).collect(),
        strict=True,
    )
    np.testing.assert_allclose(restored, raw, atol=1e-9)
