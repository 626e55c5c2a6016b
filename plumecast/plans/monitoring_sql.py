"""DuckDB SQL reference queries for ``plans.monitoring``."""

from plumecast.plans.common_sql import (
    EXAMPLES,
    FORECASTS,
    HISTORY,
    LIVE_DAYS,
    LIVE_POLLUTION,
    MEASURES,
    REPORT_DAY,
    RMSE,
    SMAPE,
    band_expr,
    unpivot_pollutants,
    render_each,
    predictions_query,
)

_MATCHED = f"""(
    SELECT site_id, pollutant, target_date, (target_date - date_predicted)::INT AS horizon,
        prediction_value AS predicted, concentration AS actual
    FROM {FORECASTS}
    JOIN (SELECT *, obs_date AS target_date FROM {unpivot_pollutants(LIVE_POLLUTION)}) USING (site_id, pollutant, target_date)
    WHERE horizon IN (1, 2, 3))"""
_PAIRS = f"(FROM {_MATCHED} WHERE predicted + actual IS NOT NULL)"
_METRIC_EXPRS = f"count(*) AS n_pairs, {RMSE} AS rmse, 100 * {SMAPE} AS smape_pct"

MONITOR_ACCURACY = (
    f"SELECT site_id, pollutant, horizon, {_METRIC_EXPRS} FROM {_PAIRS} GROUP BY ALL"
)

ACCURACY_BY_DAY = f"SELECT pollutant, horizon, target_date, {_METRIC_EXPRS} FROM {_PAIRS} GROUP BY ALL"

MONITOR_TOTALS = f"""
    SELECT site_id, pollutant, count(*) AS n_horizons, avg(rmse) AS rmse, avg(smape_pct) AS smape_pct
    FROM ({MONITOR_ACCURACY}) GROUP BY ALL"""

FORECASTS_AT_HORIZON = f"""
    SELECT *, 1 AS horizon FROM {FORECASTS} WHERE target_date = date_predicted + 1 AND pollutant IN ('NO2', 'O3')"""

FORECASTS_VS_ACTUALS = f"""
    SELECT site_id, pollutant, target_date, actual,
        {render_each("max(predicted) FILTER (horizon = {0}) AS forecast_{0}", (1, 2, 3))},
        {render_each("max(predicted - actual) FILTER (horizon = {0}) AS error_{0}", (1, 2, 3))}
    FROM {_MATCHED} GROUP BY ALL"""

FORECAST_BAND_AGREEMENT = f"""
    SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY pollutant, horizon, actual_band) AS share_of_actual
    FROM (SELECT pollutant, horizon, {band_expr("actual")} AS actual_band, {band_expr("predicted")} AS forecast_band,
        count(*) AS n_pairs FROM {_PAIRS} GROUP BY ALL)"""

HOLDOUT_FORECASTS = (
    f"""SELECT * FROM {predictions_query(f"(FROM {EXAMPLES} WHERE split = 'test')")}"""
)

HOLDOUT_HORIZON_METRICS = f"""
    SELECT site_id, pollutant, horizon, {RMSE} AS rmse, {SMAPE} AS smape FROM ({HOLDOUT_FORECASTS}) GROUP BY ALL"""

HOLDOUT_OVERALL_METRICS = f"""
    SELECT pollutant, count(DISTINCT site_id) AS n_sites, count(*) // 3 AS n_rows, {RMSE} AS rmse_pooled,
        ({render_each("sqrt(avg((predicted - actual) ^ 2) FILTER (horizon = {0}))", (1, 2, 3), " + ")}) / 3 AS rmse_mean,
        {SMAPE} AS smape
    FROM ({HOLDOUT_FORECASTS}) GROUP BY ALL"""


def _unpivot_measures(table: str) -> str:
    return render_each(
        f"SELECT site_id, '{{0}}' AS measure, {{0}}::DOUBLE AS value FROM {table}",
        MEASURES,
        " UNION ALL ",
    )


LIVE_INPUT_DRIFT = f"""
    WITH week AS (FROM {LIVE_DAYS} WHERE {REPORT_DAY} - obs_date BETWEEN 0 AND 7),
    season AS (FROM {HISTORY} WHERE month(obs_date) = month({REPORT_DAY})),
    usual AS (
        SELECT site_id, measure, count(value) AS n, avg(value) AS history_mean, stddev_pop(value) AS history_std,
            min(value) AS lowest, max(value) AS highest
        FROM ({_unpivot_measures("season")}) GROUP BY ALL)
    SELECT site_id, measure, count(value) AS n_live, coalesce(n, 0) AS n_history, avg(value) AS live_mean, history_mean,
        history_std, CASE WHEN lowest < highest THEN (avg(value) - history_mean) / history_std END AS shift,
        CASE WHEN n > 0 THEN count(*) FILTER (value < lowest OR value > highest) END AS n_outside
    FROM ({_unpivot_measures("week")}) LEFT JOIN usual USING (site_id, measure)
    GROUP BY site_id, measure, n, history_mean, history_std, lowest, highest"""
