"""DuckDB SQL reference queries for the final tables of ``plans.streams`` that have no batch equivalent."""

from plumecast.plans.common_sql import (
    LIVE_POLLUTION,
    LIVE_WEATHER,
    band_expr,
    unpivot_pollutants,
    nan_to_null,
    status_expr,
)
from plumecast.plans.feeds_sql import MEASUREMENT_ENTRIES

CURRENT_WEATHER = f"SELECT * FROM {LIVE_WEATHER}"

LATEST_STATUS = f"""
    SELECT *, {status_expr("concentration")} AS status, {band_expr("concentration")} AS band FROM {unpivot_pollutants(LIVE_POLLUTION)}
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY site_id)"""

CLOSED_DAY_MEAN = f"""
    WITH arrivals AS (
        SELECT DISTINCT *, measured_at::DATE + (hour(measured_at) >= 9)::INT AS obs_date,
            received_at >= obs_date + INTERVAL 33 HOUR AS is_late
        FROM hourly_readings WHERE measured_at IS NOT NULL),
    counted AS (
        SELECT *, CASE WHEN reading_id = max(reading_id) FILTER (NOT is_late) OVER (
            PARTITION BY site_id, station_code, pollutant, measured_at) THEN {nan_to_null("concentration")} END AS value
        FROM arrivals)
    SELECT site_id, pollutant, obs_date, count(value) AS n_values, avg(value) AS mean_value,
        count(*) FILTER (is_late) AS n_late
    FROM counted GROUP BY ALL"""

LATEST_READINGS = f"""
    SELECT site_id, station_code, pollutant, measured_at, response_id, concentration
    FROM ({MEASUREMENT_ENTRIES}) WHERE measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, station_code, pollutant, measured_at ORDER BY response_id DESC, entry_no DESC) = 1"""
