"""DuckDB SQL equivalents of the plans in ``plans.dashboard``."""

from plumecast.plans.common_sql import (
    FORECASTS,
    LIVE_DAYS,
    LIVE_POLLUTION,
    LIVE_WEATHER,
    MEASURES,
    REPORT_DAY,
    to_archive_units,
    band_expr,
    unpivot_pollutants,
    cut,
    render_each,
    nearest,
    status_expr,
)

RECENT_WEEK_TABLE = f"""
    SELECT site_id, obs_date, {render_each("{0}", MEASURES)}, dayname(obs_date) AS weekday
    FROM {to_archive_units(LIVE_WEATHER)} LEFT JOIN {LIVE_POLLUTION} USING (site_id, obs_date)
    WHERE {REPORT_DAY} - obs_date BETWEEN 0 AND 7"""

CURRENT_CONDITIONS = f"""
    SELECT site_id, obs_date, {nearest("mean_temp * 0.1::DOUBLE")} AS temperature_c,
        {nearest("pressure * 0.1::DOUBLE")} AS pressure_hpa,
        {nearest("precipitation * 0.1::DOUBLE")} AS precipitation_mm,
        humidity AS humidity_pct, global_radiation AS radiation, wind_speed / 10 AS wind_ms,
        {nearest("days.no2")} AS no2, {nearest("days.o3")} AS o3,
        {status_expr("days.no2", "40")} AS no2_status, {status_expr("days.o3", "120")} AS o3_status,
        {render_each(f"{cut('days.{0}')} - {cut('lag(days.{0}) OVER w')} AS {{0}}_delta", ("no2", "o3"))}
    FROM ({RECENT_WEEK_TABLE}) AS days WINDOW w AS (PARTITION BY site_id ORDER BY obs_date)
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY site_id)"""

CURRENT_CONDITION_LABELS = f"""
    SELECT * REPLACE (temperature_c || ' °C' AS temperature_c, pressure_hpa || ' hPa' AS pressure_hpa,
        precipitation_mm || ' mm' AS precipitation_mm, humidity_pct || ' %' AS humidity_pct,
        radiation || ' W/m²' AS radiation, wind_ms || ' m/s' AS wind_ms, no2 || ' µg/m³' AS no2, o3 || ' µg/m³' AS o3)
    FROM ({CURRENT_CONDITIONS})"""

LATEST_POLLUTION_ROWS = f"""
    SELECT * EXCLUDE (arrival_id) FROM {LIVE_POLLUTION}
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY obs_date DESC) <= 2"""

FORECASTS_ISSUED_ON = f"""
    SELECT *, (target_date - date_predicted)::INT AS horizon FROM {FORECASTS}
    WHERE date_predicted = {REPORT_DAY} AND horizon BETWEEN 1 AND 3 AND pollutant IN ('NO2', 'O3')"""

FORECAST_TIMELINE = f"""
    WITH slots AS (
        SELECT *, {REPORT_DAY} + unnest(range(-7, 4))::INT AS timeline_date
        FROM (SELECT site_id, unnest(['NO2', 'O3']) AS pollutant
            FROM (SELECT site_id FROM feed_pollution UNION SELECT site_id FROM forecast_history))),
    filled AS (
        SELECT site_id, pollutant, timeline_date, if(timeline_date <= {REPORT_DAY}, 'observed', 'forecast') AS kind,
            if(kind = 'observed', observed.concentration, prediction_value) AS concentration
        FROM slots
        LEFT JOIN (SELECT *, obs_date AS timeline_date FROM {unpivot_pollutants(LIVE_POLLUTION)}) AS observed
            USING (site_id, pollutant, timeline_date)
        LEFT JOIN (SELECT *, target_date AS timeline_date FROM {FORECASTS} WHERE date_predicted = {REPORT_DAY})
            USING (site_id, pollutant, timeline_date))
    SELECT *, {band_expr("concentration")} AS band FROM filled"""

INPUT_COMPLETENESS_REPORT = f"""
    WITH cells AS (
        SELECT site_id, obs_date::VARCHAR AS day, unnest({list(MEASURES)}) AS measure,
            unnest([{render_each("{0} IS NULL", MEASURES)}]) AS missing
        FROM (SELECT DISTINCT site_id, {REPORT_DAY} - unnest(range(8))::INT AS obs_date FROM stations)
        LEFT JOIN {LIVE_DAYS} USING (site_id, obs_date))
    SELECT site_id, NOT bool_or(missing) AS is_complete, count(*) FILTER (missing) AS n_missing,
        coalesce(list(DISTINCT measure ORDER BY measure) FILTER (missing), []) AS missing_measures,
        coalesce(list(DISTINCT day ORDER BY day) FILTER (missing), []) AS missing_dates
    FROM cells GROUP BY site_id"""
