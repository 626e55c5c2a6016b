"""End-to-end tests of the training and tuning jobs, from historical data to the model store and run log."""

import json
from dataclasses import replace

import numpy as np
import pytest

from plumecast.domain import POLLUTANTS
from plumecast.operators.features import FeatureSpec
from plumecast.plans import features_sql, forecasting, forecasting_sql
from plumecast.sources import layouts
from plumecast.sources.run_log import RunLog
from plumecast.sources.stored_table import StoredTable
from plumecast.sources.training_input import TrainingInput
from tests.support import to_sorted_pandas, run_sql

KEY = ["pollutant", "site_id", "obs_date", "horizon"]
MULTI_BLOCK_INPUT = TrainingInput(block_rows=200)


class ReferenceModel:
    """NumPy least-squares reference model for one pollutant, using the training frame and scalers computed in SQL."""

    def __init__(self, data_dir, pollutant):
        spec = FeatureSpec(pollutant)
        self.features = list(spec.features)
        self.targets = list(spec.targets)
        sql = getattr(features_sql, f"TRAINING_FRAME_{pollutant}")
        self.rows = to_sorted_pandas(run_sql(sql, data_dir), "site_id", "obs_date")
        scalers = (
            run_sql(features_sql.FIT_SCALERS, data_dir)
            .to_pandas()
            .query("pollutant == @pollutant")
        )
        self.mean, self.scale = (
            scalers.pivot(index="site_id", columns="column_name", values=name)
            for name in ("mean_value", "scale_value")
        )

    def split(self, name):
        return self.rows[self.rows.split == name]

    def weights(self, train):
        return np.linalg.lstsq(train[self.features], train[self.targets], rcond=1e-6)[0]

    def unscaled(self, site_ids, outputs):
        return (
            outputs * self.scale.loc[site_ids, self.targets].to_numpy()
            + self.mean.loc[site_ids, self.targets].to_numpy()
        )

    def forecasts(self, train, test):
        return self.unscaled(
            test.site_id, test[self.features].to_numpy() @ self.weights(train)
        )

    def actuals(self, test):
        return self.unscaled(test.site_id, test[self.targets].to_numpy())


@pytest.fixture(scope="module")
def expected(small_dir):
    return {pollutant: ReferenceModel(small_dir, pollutant) for pollutant in POLLUTANTS}


def read_logged_runs(spark, folder):
    return {
        run.run_name: run for run in RunLog(spark, f"{folder}/runs").runs().collect()
    }


def compute_rmse_by_horizon(pairs, column="predicted"):
    return ((pairs[column] - pairs.actual) ** 2).groupby(
        [pairs.pollutant, pairs.horizon]
    ).mean() ** 0.5


def test_newly_published_models_forecast_from_live_feeds(
    spark, small_dir, expected, tmp_path
):
    forecasts_df = forecasting.train_publish_forecast(spark, small_dir, str(tmp_path))
    forecast_groups = to_sorted_pandas(forecasts_df, "target_date").groupby(
        ["pollutant", "site_id"]
    )
    input_groups = to_sorted_pandas(
        run_sql(forecasting_sql.SERVING_FRAME, small_dir), "feature_no"
    ).groupby(["pollutant", "site_id"])
    assert forecast_groups.ngroups > 0
    assert set(forecast_groups.groups) == {
        (label, site)
        for label, site in input_groups.groups
        if site in expected[label].mean.index
    }
    for (pollutant, site), actual in forecast_groups:
        model = expected[pollutant]
        raw = input_groups.get_group((pollutant, site)).raw_value.to_numpy()
        scaled = (raw - model.mean.loc[site, model.features]) / model.scale.loc[
            site, model.features
        ]
        np.testing.assert_allclose(
            actual.prediction_value,
            model.unscaled(site, scaled @ model.weights(model.split("train"))),
        )
    assert forecasts_df.exceptAll(
        StoredTable(spark, f"{tmp_path}/forecasts", layouts.FORECASTS).read()
    ).isEmpty()
