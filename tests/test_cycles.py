"""Tests for jobs that consume upstream job outputs, and for model and feature-setting selection."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from plumecast.domain import MEASUREMENT_COLUMNS
from plumecast.plans import (
    REFRESH_DAY,
    common_sql,
    cycles,
    feeds_sql,
    forecasting,
    forecasting_sql,
    monitoring_sql,
    selection,
)
from plumecast.sources.exports import read_parquet
from plumecast.sources.model_store import ModelStore
from plumecast.sources.run_log import RunLog
from plumecast.sources.tables import get_table_path
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    run_sql,
    collect_sorted_tuples,
    write_table,
)


def test_daily_cycle_reports_from_refreshed_stores(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    refreshed_dir = tmp_path / "after"
    refresh_queries = {
        "stations": "FROM stations",
        "published_models": "FROM published_models",
        "feed_weather": f"SELECT 0 AS arrival_id, * FROM ({feeds_sql.REFRESH_WEATHER_STORE})",
        "feed_pollution": f"SELECT 0 AS arrival_id, * FROM ({feeds_sql.REFRESH_POLLUTION_STORE})",
        "forecast_history": forecasting_sql.DAILY_FORECAST_REFRESH,
    }
    for name, sql in refresh_queries.items():
        write_table(refreshed_dir, name, run_sql(sql, odd_dir))
    forecast_template = """(SELECT prediction_value FROM forecast_history f WHERE f.site_id = s.site_id
        AND f.pollutant = s.pollutant AND date_predicted = today AND target_date = today + {0}) AS forecast_{0}"""
    next_date_template = """(SELECT if(max(obs_date) > today, NULL, coalesce(max(obs_date) + 1, today - 6)) FROM feed_{0} f
        WHERE f.site_id = s.site_id AND obs_date > today - 361) AS next_{0}_date"""
    summary_sql = f"""
        SELECT site_id, pollutant, concentration AS observed, {common_sql.render_each(forecast_template, (1, 2, 3))},
            coalesce(n_pairs, 0) AS n_pairs, rmse, smape_pct, {common_sql.render_each(next_date_template, ("weather", "pollution"))}
        FROM (SELECT DISTINCT site_id, unnest(['NO2', 'O3']) AS pollutant FROM stations) s
        LEFT JOIN (FROM {common_sql.unpivot_pollutants("feed_pollution")} WHERE obs_date = today) USING (site_id, pollutant)
        LEFT JOIN ({monitoring_sql.MONITOR_TOTALS}) USING (site_id, pollutant)
        LEFT JOIN (SELECT site_id, pollutant, sum(n_pairs) AS n_pairs FROM ({monitoring_sql.MONITOR_ACCURACY})
            GROUP BY ALL) USING (site_id, pollutant)""".replace(
        "today", common_sql.REFRESH_DAY
    )

    for _ in range(2):
        actual_df = cycles.refresh_and_report(spark, odd_dir, output_dir)
        assert_same_table(actual_df, run_sql(summary_sql, str(refreshed_dir)))

    tomorrow = REFRESH_DAY + timedelta(1)
    forecasts = collect_sorted_tuples(
        actual_df.where("forecast_1 IS NOT NULL"), "site_id", "pollutant", "forecast_1"
    )
    timeline_df = (
        read_parquet(spark, f"{output_dir}/reports/timeline")
        .where(col("timeline_date") == tomorrow)
        .dropna()
    )
    assert (
        forecasts
        and collect_sorted_tuples(timeline_df, "site_id", "pollutant", "concentration")
        == forecasts
    )
    assert (tomorrow, tomorrow) in collect_sorted_tuples(
        actual_df, "next_weather_date", "next_pollution_date"
    )
    backfilled_df = forecasting.backfill_forecast_issues(spark, odd_dir, output_dir)
    assert_same_table(
        backfilled_df,
        run_sql(forecasting_sql.BACKFILL_FORECAST_ISSUES, str(refreshed_dir)),
    )


def build_o3_examples(
    daily: pd.DataFrame, lag_days: int, sma_days: int, days_ahead: int
) -> pd.DataFrame:
    daily = (
        daily.set_index(pd.to_datetime(daily.obs_date))[list(MEASUREMENT_COLUMNS)]
        .astype(float)
        .sort_index()
        .asfreq("D")
    )
    lag_inputs = daily.drop(columns=["precipitation", "pressure"])
    pollution = daily[["no2", "o3"]]
    angles = (
        2
        * np.pi
        * pd.DataFrame(
            {0: daily.index.weekday / 7, 1: (daily.index.month - 1) / 12},
            index=daily.index,
        )
    )
    features = [
        daily,
        np.sin(angles),
        np.cos(angles),
        lag_inputs.rolling(sma_days).mean(),
    ]
    features += [lag_inputs.shift(k) for k in range(1, lag_days + 1)]
    features += [pollution.shift(k) for k in (362, *range(365, 366 + lag_days))]
    return pd.concat(
        [*features, *(daily.o3.shift(-k) for k in range(1, days_ahead + 1))],
        axis=1,
        ignore_index=True,
    ).dropna()


def test_feature_setting_scores_match_pandas_reference(spark, small_dir, tmp_path):
    settings = ["3,14,1", "2,1,5"]
    result_df = selection.compare_feature_settings(
        spark, small_dir, str(tmp_path), pollutants=["O3"], settings=settings
    )
    history = pq.read_table(get_table_path(small_dir, "daily_history")).to_pandas()
    scores_by_setting = to_sorted_pandas(result_df, "horizon").groupby(
        ["lag_days", "sma_days", "days_ahead"]
    )
    assert set(scores_by_setting.groups) == {(3, 14, 1), (2, 1, 5)}
    for (lag_days, sma_days, days_ahead), scores in scores_by_setting:
        examples_by_site = {
            site: build_o3_examples(daily, lag_days, sma_days, days_ahead).to_numpy()
            for site, daily in history.groupby("site_id")
        }
        scales = {
            site: np.where(rows[:-730].std(0) > 1e-9, rows[:-730].std(0), 1)
            for site, rows in examples_by_site.items()
        }
        scaled = {
            site: (rows - rows[:-730].mean(0)) / scales[site]
            for site, rows in examples_by_site.items()
        }
        train = np.vstack([rows[:-730] for rows in scaled.values()])
        weights = np.linalg.lstsq(
            train[:, :-days_ahead], train[:, -days_ahead:], rcond=1e-6
        )[0]
        for site, rows in scaled.items():
            site_scores = scores[scores.site_id == site]
            squared_errors = (
                (rows[:, :-days_ahead] @ weights - rows[:, -days_ahead:])
                * scales[site][-days_ahead:]
            ) ** 2
            assert set(
                zip(site_scores.n_features, site_scores.n_train, strict=True)
            ) == {(len(weights), len(rows) - 730)}
            np.testing.assert_allclose(
                site_scores.val_rmse, squared_errors[-730:-365].mean(0) ** 0.5
            )
            np.testing.assert_allclose(
                site_scores.test_rmse, squared_errors[-365:].mean(0) ** 0.5
            )
    assert (
        ModelStore(spark, f"{tmp_path}/models").load("linear_3_14_1_O3").spec.sma_days
        == 14
    )
    runs_df = RunLog(spark, f"{tmp_path}/runs").runs()
    assert runs_df.where("scores.rmse_day_5 > 0 AND params.lag_days = '2'").count() == 1
    with pytest.raises(ValueError, match="PM10"):
        selection.compare_feature_settings(spark, small_dir, pollutants=["PM10"])


def predict_with_saved_trees(model: dict, x: np.ndarray) -> np.ndarray:
    feature_names = list(common_sql.feature_exprs(model["pollutant"]))
    x_scaled = (
        x[:, [feature_names.index(name) for name in model["features"]]]
        - model["feature_mean"]
    ) / model["feature_scale"]
    outputs = np.zeros((len(x), 3))
    for tree in model["trees"]:
        nodes = {name: np.array(values) for name, values in tree.items()}
        node_idx = np.zeros(len(x), int)
        while (feature_no := nodes["feature_no"][node_idx]).any():
            is_below = (
                x_scaled[np.arange(len(x)), feature_no - 1]
                < nodes["threshold"][node_idx]
            )
            node_idx = np.where(
                feature_no,
                np.where(is_below, nodes["below"][node_idx], nodes["above"][node_idx])
                - 1,
                node_idx,
            )
        outputs[:, tree["horizon"] - 1] += nodes["leaf_value"][node_idx]
    return outputs * model["target_scale"] + model["target_mean"]


def test_selects_saved_model_with_lowest_validation_rmse(spark, small_dir, tmp_path):
    actual = to_sorted_pandas(
        selection.select_saved_model(spark, small_dir, str(tmp_path)),
        "model_name",
        "site_id",
    )

    all_examples = run_sql(f"FROM {common_sql.EXAMPLES}", small_dir).to_pandas()
    for model in pq.read_table(
        get_table_path(small_dir, "saved_tree_models")
    ).to_pylist():
        examples = all_examples[all_examples.pollutant == model["pollutant"]]
        examples = examples.assign(
            mse=(
                (
                    predict_with_saved_trees(model, np.stack(examples.x))
                    - np.stack(examples.y)
                )
                ** 2
            ).mean(axis=1)
        )
        rmse = examples.groupby(["split", "site_id"]).mse.mean() ** 0.5
        scores = actual[actual.model_name == f"trees_{model['pollutant']}"]
        np.testing.assert_allclose(
            scores[["val_rmse", "test_rmse"]].T, [rmse["validation"], rmse["test"]]
        )
        np.testing.assert_allclose(
            scores.overall_val_rmse,
            examples[examples.split == "validation"].mse.mean() ** 0.5,
        )
    published_metrics = to_sorted_pandas(
        run_sql(monitoring_sql.HOLDOUT_HORIZON_METRICS, small_dir), "site_id"
    ).query("pollutant == 'O3'")
    smape = actual[actual.model_name == "linear_O3"].test_smape
    np.testing.assert_allclose(smape, published_metrics.groupby("site_id").smape.mean())

    assert actual.best_at_site.equals(
        actual.groupby(["pollutant", "site_id"]).val_rmse.rank("dense") == 1
    )
    assert actual.is_chosen.equals(
        actual.groupby("pollutant").overall_val_rmse.rank("dense") == 1
    )
    chosen_models = collect_sorted_tuples(
        read_parquet(spark, f"{tmp_path}/reports/chosen_models"), "model_name"
    )
    assert [name for (name,) in chosen_models] == list(
        actual[actual.is_chosen].model_name.unique()
    ) and len(chosen_models) == 2
    assert (
        RunLog(spark, f"{tmp_path}/runs").runs().where("scores.smape_day_3 > 0").count()
        == 4
    )
    with pytest.raises(KeyError, match="unknown"):
        selection.select_saved_model(
            spark, small_dir, str(tmp_path), model_names=["linear_O3", "unknown"]
        )
