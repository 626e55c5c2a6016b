"""DuckDB SQL equivalents of the plans in ``plans.features``."""

from plumecast.plans.common_sql import (
    EXAMPLES,
    FEATURE_NAMES,
    HISTORY,
    LIVE_POLLUTION,
    MEASURES,
    unpivot_pollutants,
    complete_inputs_query,
    render_each,
    feature_exprs,
    target_exprs,
)

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

CALENDAR_FEATURES = """
    SELECT site_id, obs_date, (isodow(obs_date) - 1)::INT AS weekday_no, dayname(obs_date) AS weekday_name,
        month(obs_date)::INT AS month_no, monthname(obs_date) AS month_name, year(obs_date)::INT AS year_no,
        strftime(obs_date, '%Y-%m-%d') AS iso_date,
        sin(2 * pi() * weekday_no / 7) AS weekday_sin, cos(2 * pi() * weekday_no / 7) AS weekday_cos,
        sin(2 * pi() * (month_no - 1) / 12) AS month_sin, cos(2 * pi() * (month_no - 1) / 12) AS month_cos
    FROM daily_history"""

CALENDAR_ONE_HOT = f"""
    SELECT site_id, obs_date, {render_each("(lower(dayname(obs_date)) = '{0}')::INT AS weekday_{0}", _WEEKDAYS)},
        {render_each("(month(obs_date) = {0})::INT AS month_{0}", range(1, 13))}
    FROM daily_history"""

LAG_LEAD_FEATURES = f"""
    SELECT *, {render_each("lag(concentration, {0}) OVER w AS lag_{0}", range(1, 8))},
        {render_each("lead(concentration, {0}) OVER w AS lead_{0}", range(1, 4))}
    FROM {unpivot_pollutants(HISTORY)} WINDOW w AS (PARTITION BY site_id, pollutant ORDER BY obs_date)"""

MOVING_AVERAGE = f"""
    SELECT site_id, obs_date, {render_each("if(count({0}) OVER w = 7, avg({0}) OVER w, NULL) AS {0}_sma_7", MEASURES)}
    FROM {HISTORY} WINDOW w AS (PARTITION BY site_id ORDER BY obs_date ROWS 6 PRECEDING)"""

# The window can stop at 200 preceding rows: older values have under 1e-24 of the weight of a non-null current row.
_WEIGHTED_MEAN = """CASE WHEN {0} IS NOT NULL THEN
    list_sum(list_transform(list({0}) OVER w, lambda v, i: v * pow(0.75, -i)))
    / list_sum(list_transform(list({0}) OVER w, lambda v, i: if(v IS NULL, 0, pow(0.75, -i)))) END AS {0}"""

EXP_MOVING_AVERAGE = f"""
    SELECT site_id, obs_date, {render_each("last_value({0} IGNORE NULLS) OVER w AS {0}_ema_7", MEASURES)}
    FROM (SELECT site_id, obs_date, {render_each(_WEIGHTED_MEAN, MEASURES)}
        FROM {HISTORY} WINDOW w AS (PARTITION BY site_id ORDER BY obs_date ROWS 200 PRECEDING))
    WINDOW w AS (PARTITION BY site_id ORDER BY obs_date)"""

LAST_YEAR_LOOKUP = f"""
    WITH live AS (FROM {unpivot_pollutants(LIVE_POLLUTION)}),
    known AS (FROM live UNION ALL FROM {unpivot_pollutants(HISTORY)} ANTI JOIN live USING (site_id, obs_date)),
    wanted AS (SELECT site_id, pollutant, obs_date AS day, unnest(range(362, 373))::INT AS back FROM live)
    SELECT site_id, pollutant, day AS obs_date, max(concentration) FILTER (back = 365) AS last_year,
        {render_each("max(concentration) FILTER (back = 365 + {0}) AS before_{0}", range(1, 8))},
        max(concentration) FILTER (back = 362) AS after_3
    FROM (SELECT *, day - back AS obs_date FROM wanted) LEFT JOIN known USING (site_id, pollutant, obs_date)
    GROUP BY site_id, pollutant, day"""

TRAINING_SPLIT_SUMMARY = f"""
    SELECT site_id, pollutant, count(*) AS n_rows, count(complete) AS n_complete, n_rows - n_complete AS n_dropped,
        n_complete > 730 AS accepted, greatest(n_complete - 730, 0) AS n_train,
        {render_each("min(obs_date) FILTER (split = '{0}') AS {0}_start", ("train", "validation", "test"))}
    FROM {unpivot_pollutants(HISTORY)}
    LEFT JOIN (SELECT site_id, pollutant, obs_date, true AS complete
        FROM {complete_inputs_query(HISTORY)} WHERE list_count(y) = 3) USING (site_id, pollutant, obs_date)
    LEFT JOIN (SELECT site_id, pollutant, obs_date, split FROM {EXAMPLES}) USING (site_id, pollutant, obs_date)
    GROUP BY site_id, pollutant"""

FIT_SCALERS = f"""
    SELECT site_id, pollutant, column_name, if(column_name LIKE '%plus%', 'target', 'feature') AS kind,
        avg(value) AS mean_value, if(min(value) = max(value), 1, stddev_pop(value)) AS scale_value
    FROM (
        SELECT site_id, pollutant, unnest(x || y) AS value,
            unnest(names || [{render_each("lower(pollutant) || '_plus_{0}_day'", (1, 2, 3))}]) AS column_name
        FROM {EXAMPLES} JOIN {FEATURE_NAMES} USING (pollutant) WHERE split = 'train')
    GROUP BY site_id, pollutant, column_name"""


def _training_frame_query(pollutant: str) -> str:
    column_names = [*feature_exprs(pollutant), *target_exprs(pollutant)]
    select_list = ", ".join(
        f"numbers[{index}] AS {name}"
        for index, name in enumerate(column_names, start=1)
    )
    return f"""
        WITH frame AS (
            SELECT site_id, obs_date, split, {select_list}
            FROM (SELECT *, x || y AS numbers FROM {EXAMPLES} WHERE pollutant = '{pollutant}')),
        scalers AS (
            SELECT site_id,
                {render_each("avg({0}) AS mean_of_{0}, if(min({0}) = max({0}), 1, stddev_pop({0})) AS scale_of_{0}", column_names)}
            FROM frame WHERE split = 'train' GROUP BY site_id)
        SELECT site_id, obs_date, split, {render_each("({0} - mean_of_{0}) / scale_of_{0} AS {0}", column_names)}
        FROM frame JOIN scalers USING (site_id)"""


TRAINING_FRAME_NO2 = _training_frame_query("NO2")
TRAINING_FRAME_O3 = _training_frame_query("O3")
