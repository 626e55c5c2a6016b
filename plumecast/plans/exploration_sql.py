"""DuckDB SQL equivalents of the plans in ``plans.exploration``."""

from plumecast.plans.common_sql import (
    HISTORY,
    POLLUTANT_LIMIT,
    MEASURES,
    band_expr,
    unpivot_pollutants,
    cut,
    render_each,
    status_expr,
)

_POLLUTION = unpivot_pollutants(HISTORY)
_WEEK_END = "(obs_date + (7 - isodow(obs_date))::INT)"
_CALENDAR = f"""(
    SELECT * FROM (
        SELECT site_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
        FROM daily_history GROUP BY site_id)
    LEFT JOIN (SELECT *, true AS is_stored FROM {HISTORY}) USING (site_id, obs_date))"""


def _unpivot_measures(table: str) -> str:
    values = render_each("{0}::DOUBLE", MEASURES)
    return f"(SELECT *, unnest({list(MEASURES)}) AS measure, unnest([{values}]) AS value FROM {table})"


COLUMN_STATS = f"""
    SELECT site_id, measure, count(value) AS n_values, stddev_samp(value) AS std_dev, var_samp(value) AS variance,
        min(value) AS min_value, max(value) AS max_value
    FROM {_unpivot_measures(HISTORY)} GROUP BY ALL"""

CORRELATION_MATRIX = f"""
    SELECT site_id, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS n_days,
        nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
    FROM {_unpivot_measures(HISTORY)} a JOIN {_unpivot_measures(HISTORY)} b USING (site_id, obs_date) GROUP BY ALL"""

HISTORY_MISSING_REPORT = f"""
    WITH runs AS (
        SELECT *, count(value) OVER (PARTITION BY site_id, measure ORDER BY obs_date) AS run
        FROM {_unpivot_measures(_CALENDAR)}),
    sized AS (SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY site_id, measure, run) AS gap FROM runs)
    SELECT site_id, measure, count(*) AS n_days, count(*) - count(is_stored) AS n_absent,
        count(*) - count(value) AS n_missing, min(obs_date) FILTER (value IS NULL) AS first_missing,
        max(obs_date) FILTER (value IS NULL) AS last_missing, max(gap) AS longest_gap
    FROM sized GROUP BY ALL"""

COMPLETE_DAYS = (
    f"SELECT * FROM {HISTORY} WHERE {render_each('{0} IS NOT NULL', MEASURES, ' AND ')}"
)

MINMAX_SCALE = f"""
    SELECT site_id, obs_date,
        {render_each("({0} - min({0}) OVER w) / coalesce(nullif(max({0}) OVER w - min({0}) OVER w, 0), 1) AS {0}", MEASURES)}
    FROM {HISTORY} WINDOW w AS (PARTITION BY site_id)"""

FORWARD_FILL = f"""
    SELECT site_id, obs_date, {render_each("last_value({0} IGNORE NULLS) OVER w AS {0}", MEASURES)},
        is_stored IS NULL AS day_added
    FROM {_CALENDAR} WINDOW w AS (PARTITION BY site_id ORDER BY obs_date)"""

SEASONAL_DECOMPOSE = f"""
    WITH series AS (
        SELECT site_id, pollutant, obs_date, concentration AS observed,
            (obs_date - min(obs_date) OVER whole) % 365 AS phase,
            CASE WHEN count(*) OVER around = 365 THEN avg(concentration) OVER around END AS trend
        FROM {unpivot_pollutants(f"({FORWARD_FILL})")} WHERE concentration IS NOT NULL
        WINDOW whole AS (PARTITION BY site_id, pollutant),
            around AS (PARTITION BY site_id, pollutant ORDER BY obs_date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
        QUALIFY count(*) OVER whole >= 730),
    phases AS (
        SELECT site_id, pollutant, phase,
            avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY site_id, pollutant) AS seasonal
        FROM series GROUP BY site_id, pollutant, phase)
    SELECT site_id, pollutant, obs_date, observed, trend, seasonal, observed - trend - seasonal AS residual
    FROM series JOIN phases USING (site_id, pollutant, phase)"""

WEEKLY_MEAN_LAST_YEAR = f"""
    WITH kept AS (
        SELECT *, {_WEEK_END} AS week_end FROM {_POLLUTION}
        QUALIFY obs_date >= max(obs_date) OVER (PARTITION BY site_id) - INTERVAL 1 YEAR)
    SELECT site_id, pollutant, week_end, count(concentration) AS n_days, avg(concentration) AS mean_value
    FROM (SELECT site_id, pollutant,
            unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
        FROM kept GROUP BY site_id, pollutant)
    LEFT JOIN kept USING (site_id, pollutant, week_end) GROUP BY ALL"""

WEEKDAY_PROFILE = f"""
    SELECT site_id, pollutant, weekday_no, dayname(DATE '2024-01-01' + weekday_no) AS weekday_name,
        count(concentration) FILTER (isodow(obs_date) = weekday_no + 1) AS n_days,
        avg(concentration) FILTER (isodow(obs_date) = weekday_no + 1) AS mean_value
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS weekday_no FROM {_POLLUTION}) GROUP BY ALL"""

COHORT_WEEKS = f"""
    SELECT site_id, pollutant, cohort, {_WEEK_END} AS week_end, avg(concentration) AS week_mean
    FROM (SELECT *, if(year(obs_date) = max(year(obs_date)) OVER (PARTITION BY site_id), 'Current Year', 'Normal Year')
        AS cohort FROM {_POLLUTION})
    WHERE concentration IS NOT NULL GROUP BY ALL"""

NORMAL_YEAR_PROFILE = f"""
    SELECT site_id, pollutant, cohort, month(week_end)::INT AS month_no, count(*) AS n_weeks,
        avg(week_mean) AS mean_value
    FROM ({COHORT_WEEKS}) GROUP BY ALL"""

DAILY_LIMIT_STATUS = f"""
    SELECT *, {status_expr("concentration")} AS status, {band_expr("concentration")} AS band,
        {cut("concentration")} - {cut("lag(concentration) OVER w")} AS delta
    FROM {_POLLUTION} WINDOW w AS (PARTITION BY site_id, pollutant ORDER BY obs_date)"""

LIMIT_EXCEEDANCE_SUMMARY = f"""
    WITH days AS (
        SELECT *, year(obs_date)::INT AS year_no,
            obs_date - (row_number() OVER (PARTITION BY site_id, pollutant, status ORDER BY obs_date))::INT AS spell
        FROM ({DAILY_LIMIT_STATUS}) WHERE concentration IS NOT NULL),
    sized AS (
        SELECT *, count(*) FILTER (status = 'Bad') OVER (PARTITION BY site_id, pollutant, year_no, spell) AS length
        FROM days)
    SELECT site_id, pollutant, year_no, count(*) AS n_days, count(*) FILTER (status = 'Bad') AS n_bad,
        count(*) FILTER (concentration >= 2 * {POLLUTANT_LIMIT}) AS n_high, max(length) AS longest_spell,
        max(concentration) AS peak_value, first(obs_date ORDER BY concentration DESC, obs_date) AS peak_date
    FROM sized GROUP BY ALL"""
