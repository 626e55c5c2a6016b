"""Tests for the walk-forward backtest, compared against an independent NumPy fit for each year."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from plumecast.plans import common_sql, selection
from tests.support import assert_same_table, run_sql, write_table


def reference_yearly_backtest(data_dir: str, pollutant: str) -> Iterator[dict]:
    sql = f"""
        SELECT site_id, year(obs_date), year(obs_date + 3), x || y FROM {common_sql.complete_inputs_query(common_sql.HISTORY)}
        WHERE list_count(y) = 3 AND pollutant = '{pollutant}'"""
    sites, years, last_target_years, values = (
        np.array(column.to_pylist()) for column in run_sql(sql, data_dir)
    )
    for year in np.unique(years).tolist():
        train_by_site = {
            site: values[(sites == site) & (last_target_years < year)]
            for site in np.unique(sites).tolist()
        }
        if not (
            train_by_site := {
                site: rows for site, rows in train_by_site.items() if len(rows) >= 365
            }
        ):
            continue
        scales = {
            site: np.where(np.ptp(rows, axis=0) > 0, rows.std(axis=0), 1)
            for site, rows in train_by_site.items()
        }
        train = np.vstack(
            [
                (rows - rows.mean(axis=0)) / scales[site]
                for site, rows in train_by_site.items()
            ]
        )
        weights = np.linalg.lstsq(train[:, :-3], train[:, -3:], rcond=1e-6)[0]
        for site in train_by_site.keys() & set(sites[years == year]):
            test_rows = values[(sites == site) & (years == year)]
            mean = train_by_site[site].mean(axis=0)
            scale = scales[site]
            forecasts = ((test_rows - mean) / scale)[:, :-3] @ weights * scale[
                -3:
            ] + mean[-3:]
            for horizon, (predicted, actual) in enumerate(
                zip(forecasts.T, test_rows[:, -3:].T, strict=True), start=1
            ):
                yield {
                    "site_id": site,
                    "pollutant": pollutant,
                    "test_year": year,
                    "horizon": horizon,
                } | {
                    "n_train": len(train_by_site[site]),
                    "n_test": len(test_rows),
                    "rmse": np.sqrt(np.mean((predicted - actual) ** 2)),
                    "smape": np.mean(
                        2
                        * np.abs(predicted - actual)
                        / (np.abs(predicted) + np.abs(actual))
                    ),
                    "persistence_rmse": np.sqrt(
                        np.mean((test_rows[:, int(pollutant == "O3")] - actual) ** 2)
                    ),
                }


def test_yearly_scores_match_independent_fits(spark, small_dir, tmp_path):
    discontinued_sites_sql = "SELECT * REPLACE (-site_id - 1 AS site_id, 7 AS humidity, no2 * no2 AS no2) FROM daily_history"
    last_year_sql = "(SELECT year(max(obs_date)) FROM daily_history)"
    history = run_sql(
        f"FROM daily_history UNION ALL {discontinued_sites_sql} WHERE year(obs_date) < {last_year_sql}",
        small_dir,
    )
    write_table(tmp_path, "daily_history", history)

    actual_df = selection.walk_forward_backtest(spark, str(tmp_path))

    expected = [
        row
        for pollutant in ("NO2", "O3")
        for row in reference_yearly_backtest(str(tmp_path), pollutant)
    ]
    assert (
        len({row["test_year"] for row in expected}) > 1
        and min(row["site_id"] for row in expected) < 0
    )
    assert_same_table(actual_df, pa.Table.from_pylist(expected), tolerance=1e-7)


def test_future_data_does_not_leak_into_earlier_years(spark, small_dir, tmp_path):
    before_df = selection.walk_forward_backtest(spark, small_dir, pollutants=["O3"])
    last_year = before_df.selectExpr("max(test_year)").first()[0]
    perturbed_sql = f"SELECT * REPLACE (if(obs_date > '{last_year}-01-03', 1000 - o3, o3) AS o3) FROM daily_history"
    write_table(tmp_path, "daily_history", run_sql(perturbed_sql, small_dir))
    after_df = selection.walk_forward_backtest(spark, str(tmp_path), pollutants=["O3"])
    assert_same_table(
        *(
            scores_df.where(f"test_year < {last_year}")
            for scores_df in (before_df, after_df)
        )
    )
    assert not after_df.exceptAll(before_df).isEmpty()
