"""DuckDB SQL equivalents of the plans in ``plans.forecasting``."""

from plumecast.plans.common_sql import (
    FORECASTS,
    HISTORY,
    LIVE_DAYS,
    MODELS,
    REFRESH_DAY,
    REPORT_DAY,
    complete_inputs_query,
    forecast_rows_query,
    join_live_feeds,
)
from plumecast.plans.feeds_sql import REFRESH_POLLUTION_STORE, REFRESH_WEATHER_STORE

SCORE_HISTORY = f"SELECT * FROM {forecast_rows_query(complete_inputs_query(HISTORY))}"

LIVE_FORECASTS = (
    f"SELECT * FROM {forecast_rows_query(complete_inputs_query(LIVE_DAYS))}"
)

BACKFILL_FORECAST_ISSUES = f"{LIVE_FORECASTS} ANTI JOIN forecast_history USING (site_id, pollutant, date_predicted)"

DAILY_FORECAST_REFRESH = f"""
    WITH refreshed AS (FROM {join_live_feeds(f"({REFRESH_WEATHER_STORE})", f"({REFRESH_POLLUTION_STORE})")}),
    issued AS (FROM {forecast_rows_query(complete_inputs_query("refreshed"))} WHERE date_predicted = {REFRESH_DAY})
    FROM issued UNION ALL FROM {FORECASTS} ANTI JOIN issued USING (site_id, date_predicted)"""

SERVING_FRAME = f"""
    SELECT site_id, pollutant, feature_no, features[feature_no] AS feature, x[places[feature_no]] AS raw_value,
        (raw_value - feature_mean[feature_no]) / feature_scale[feature_no] AS scaled_value
    FROM (SELECT *, generate_subscripts(features, 1) AS feature_no
        FROM {complete_inputs_query(LIVE_DAYS)} JOIN {MODELS} USING (pollutant) WHERE obs_date = {REPORT_DAY})"""
