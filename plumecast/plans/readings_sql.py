"""DuckDB SQL reference queries for ``plans.readings``."""

from plumecast.plans.common_sql import RMSE, SMAPE, nan_to_null

_READINGS = f"""(
    SELECT * REPLACE ({nan_to_null("concentration")} AS concentration) FROM hourly_readings WHERE measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, station_code, pollutant, measured_at ORDER BY reading_id DESC) = 1)"""

STATION_DAILY_MEAN = f"""
    SELECT site_id, station_code, pollutant, measured_at::DATE AS obs_date, count(concentration) AS n_values,
        avg(concentration) AS mean_value
    FROM {_READINGS} GROUP BY ALL"""

BLOCK_MEAN = f"""
    SELECT site_id, station_code, pollutant, block_no, min(measured_at)::DATE AS obs_date, count(*) AS n_rows,
        avg(concentration) AS mean_value
    FROM (SELECT *, (row_number() OVER (PARTITION BY site_id, station_code, pollutant ORDER BY measured_at) - 1) // 24
        AS block_no FROM {_READINGS})
    GROUP BY ALL"""

SITE_DAILY_MEAN = f"""
    SELECT site_id, pollutant, obs_date, count(mean_value) AS n_stations, avg(mean_value) AS mean_value
    FROM ({STATION_DAILY_MEAN}) GROUP BY ALL"""

POOLED_WINDOW_MEAN = f"""
    SELECT site_id, pollutant, measured_at::DATE + (hour(measured_at) >= 9)::INT AS obs_date,
        count(concentration) AS n_values, avg(concentration) AS mean_value
    FROM {_READINGS} GROUP BY ALL"""

DAILY_DEFINITION_GAP = f"""
    SELECT site_id, pollutant, count(*) AS n_days, avg(gap) AS mean_gap, sqrt(avg(gap * gap)) AS rms_gap,
        max(abs(gap)) AS max_abs_gap
    FROM (SELECT site_id, pollutant, serving.mean_value - training.mean_value AS gap
        FROM ({SITE_DAILY_MEAN}) training JOIN ({POOLED_WINDOW_MEAN}) serving USING (site_id, pollutant, obs_date))
    WHERE gap IS NOT NULL GROUP BY ALL"""

STATION_COVERAGE = f"""
    WITH slots AS (
        SELECT *, unnest((
            SELECT generate_series(date_trunc('hour', min(measured_at)), max(measured_at), INTERVAL 1 HOUR)
            FROM hourly_readings)) AS slot
        FROM (SELECT site_id, station_code, unnest(['NO2', 'O3']) AS pollutant FROM stations)),
    covered AS (
        SELECT DISTINCT site_id, station_code, pollutant, date_trunc('hour', measured_at) AS slot, true AS seen
        FROM {_READINGS} WHERE concentration IS NOT NULL),
    runs AS (
        SELECT site_id, station_code, pollutant, run, count(*) AS hours, count(seen) AS seen
        FROM (SELECT *, count(seen) OVER (PARTITION BY station_code, pollutant ORDER BY slot) AS run
            FROM slots LEFT JOIN covered USING (site_id, station_code, pollutant, slot))
        GROUP BY ALL)
    SELECT station_code, pollutant, site_id, sum(hours)::BIGINT AS n_hours, sum(seen)::BIGINT AS n_covered,
        sum(seen) / sum(hours) AS coverage, max(hours - seen) AS longest_outage
    FROM runs GROUP BY ALL"""

STATION_AGREEMENT = f"""
    WITH days AS (SELECT * FROM ({STATION_DAILY_MEAN}) WHERE mean_value IS NOT NULL),
    compared AS (
        SELECT *, (
            SELECT avg(mean_value) FROM days other
            WHERE other.site_id = days.site_id AND other.pollutant = days.pollutant AND other.obs_date = days.obs_date
                AND other.station_code != days.station_code) AS peers
        FROM days)
    SELECT site_id, station_code, pollutant, count(peers) AS n_days, avg(mean_value - peers) AS mean_gap,
        sqrt(avg(pow(mean_value - peers, 2))) AS rms_gap,
        if(least(stddev_pop(mean_value) FILTER (peers IS NOT NULL), stddev_pop(peers)) >= 1e-4,
            corr(mean_value, peers), NULL) AS correlation
    FROM compared GROUP BY ALL"""

BASELINE_FORECAST_ACCURACY = f"""
    WITH days AS (SELECT * FROM ({SITE_DAILY_MEAN}) WHERE pollutant IN ('NO2', 'O3') AND mean_value IS NOT NULL),
    forecasts AS (
        SELECT site_id, pollutant, obs_date + back AS issued, avg(mean_value) AS predicted
        FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM days) GROUP BY ALL HAVING count(*) = 7)
    SELECT site_id, pollutant, horizon, count(*) AS n_pairs, {RMSE} AS rmse, 100 * {SMAPE} AS smape_pct
    FROM (SELECT *, (obs_date - issued)::INT AS horizon, mean_value AS actual
        FROM forecasts JOIN days USING (site_id, pollutant))
    WHERE horizon BETWEEN 1 AND 3 GROUP BY ALL"""
