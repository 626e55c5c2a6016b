"""DuckDB SQL equivalents of the plans in ``plans.feeds``."""

from plumecast.plans.common_sql import (
    TIME_OF_DAY_PATTERN,
    FEED_WEATHER_COLUMNS,
    LIVE_POLLUTION,
    LIVE_WEATHER,
    REFRESH_DAY,
    to_archive_units,
    render_each,
    number,
    to_rounded_archive_units,
)

_LAST_YEAR_END = f"({REFRESH_DAY} - 362)"


def _fetch_ranges_query(
    feed: str, table: str, date_filter: str, start: str, end: str, skip_condition: str
) -> str:
    return f"""
        SELECT site_id, '{feed}' AS feed, last_stored, if({skip_condition}, NULL, {start}) AS start_date,
            if({skip_condition}, NULL, {end}) AS end_date
        FROM (SELECT DISTINCT site_id FROM stations)
        LEFT JOIN (SELECT site_id, max(obs_date) AS last_stored FROM {table} WHERE {date_filter} GROUP BY ALL)
            USING (site_id)"""


def _current_ranges_query(feed: str) -> str:
    start = f"coalesce(last_stored + 1, {REFRESH_DAY} - 7)"
    date_filter = f"obs_date > {_LAST_YEAR_END}"
    return _fetch_ranges_query(
        feed,
        f"feed_{feed}",
        date_filter,
        start,
        REFRESH_DAY,
        f"last_stored >= {REFRESH_DAY}",
    )


def _last_year_ranges_query(feed: str, lookback_days: int, skip_condition: str) -> str:
    start = f"coalesce(last_stored, {REFRESH_DAY} - 365 - {lookback_days})"
    date_filter = f"obs_date <= {_LAST_YEAR_END}"
    return _fetch_ranges_query(
        f"last_year_{feed}",
        f"feed_{feed}",
        date_filter,
        start,
        _LAST_YEAR_END,
        skip_condition,
    )


FETCH_RANGES = " UNION ALL ".join(
    [
        _current_ranges_query("weather"),
        _current_ranges_query("pollution"),
        _last_year_ranges_query("weather", 8, "false"),
        _last_year_ranges_query("pollution", 7, f"last_stored = {_LAST_YEAR_END}"),
    ]
)

REQUEST_GRID = f"""
    WITH due AS (
        SELECT site_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS request_date
        FROM ({FETCH_RANGES}) WHERE feed LIKE '%pollution')
    SELECT station_code, pollutant, request_date, site_id, request_date - INTERVAL 15 HOUR AS window_start,
        request_date + INTERVAL 9 HOUR AS window_end, count(*) FILTER (http_status = 200) > 0 AS answered
    FROM (SELECT *, unnest(['NO2', 'O3']) AS pollutant FROM stations JOIN due USING (site_id))
    LEFT JOIN measurement_responses USING (site_id, station_code, pollutant, request_date) GROUP BY ALL"""


def _split_csv_line(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return rf"""list_transform({raw_fields}, lambda cell: regexp_replace(cell, '^"(.*)"$', '\1'))"""


_WEATHER_LINES = rf"""(
    SELECT *, CASE WHEN regexp_full_match(day, '\d{{4}}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS obs_date
    FROM (
        SELECT *, {_split_csv_line("line")} AS cells, cells[list_position(header, 'datetime')] AS day
        FROM (
            SELECT *, {_split_csv_line("lines[1]")} AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT DISTINCT response_id, site_id, http_status,
                regexp_split_to_array(coalesce(body, ''), '\r?\n') AS lines FROM weather_responses))))"""

PARSE_WEATHER_RESPONSES = f"""
    SELECT response_id, line_no, site_id, obs_date, {number("cells[list_position(header, 'temp')]")} AS temp_c,
        {render_each(number("cells[list_position(header, '{0}')]") + " AS {0}", FEED_WEATHER_COLUMNS[1:])}
    FROM {_WEATHER_LINES} WHERE http_status = 200 AND line_no > 1 AND obs_date IS NOT NULL"""

WEATHER_RESPONSE_PROBLEMS = f"""
    SELECT response_id, nullif(line_no, 1) AS line_no, site_id, http_status, coalesce(verdict, 'bad_date') AS problem
    FROM (SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed' WHEN lines = [''] THEN 'empty'
        WHEN NOT list_contains(header, 'datetime') THEN 'no_date_column' END AS verdict FROM {_WEATHER_LINES}) AS lines
    WHERE if(lines.line_no = 1, verdict IS NOT NULL, verdict IS NULL AND line <> '' AND obs_date IS NULL)"""

_MEASUREMENT_RESPONSES = """(
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END END AS entries
    FROM measurement_responses)"""

MEASUREMENT_ENTRIES = rf"""
    SELECT * EXCLUDE (entry), entry ->> 'station_number' AS station_number, entry ->> 'formula' AS formula,
        entry ->> 'timestamp_measured' AS stamp,
        CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT{TIME_OF_DAY_PATTERN}:[0-5]\d(Z|[+-]{TIME_OF_DAY_PATTERN})') THEN
            try_strptime(left(stamp, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(
                coalesce(try_cast(stamp[20:22] AS INT) * 60 + try_cast(stamp[20] || stamp[24:25] AS INT), 0))
        END AS measured_at,
        {number("(entry ->> 'value')")} AS concentration
    FROM (SELECT * EXCLUDE (body, entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM {_MEASUREMENT_RESPONSES})"""

PARSE_MEASUREMENT_RESPONSES = f"""
    SELECT response_id, entry_no, site_id, station_number, formula, measured_at, concentration
    FROM ({MEASUREMENT_ENTRIES})"""

MEASUREMENT_RESPONSE_PROBLEMS = f"""
    SELECT response_id, site_id, station_code, pollutant, request_date, http_status,
        if(http_status = 200, 'malformed', 'failed') AS problem
    FROM {_MEASUREMENT_RESPONSES} WHERE entries IS NULL"""

HARMONIZE_WEATHER_UNITS = " UNION ALL ".join(
    f"SELECT site_id, obs_date, '{name}' AS conversion, * EXCLUDE (site_id, obs_date) FROM {converted}"
    for name, converted in (
        ("truncate", to_archive_units(LIVE_WEATHER)),
        ("round", to_rounded_archive_units(LIVE_WEATHER)),
    )
)

REFRESH_WEATHER_STORE = f"""
    WITH landed AS (
        SELECT * EXCLUDE (response_id, line_no) FROM ({PARSE_WEATHER_RESPONSES})
        QUALIFY row_number() OVER (PARTITION BY site_id, obs_date ORDER BY response_id DESC, line_no DESC) = 1)
    FROM landed
    UNION ALL SELECT * EXCLUDE (arrival_id) FROM {LIVE_WEATHER} ANTI JOIN landed USING (site_id, obs_date)"""

REFRESH_POLLUTION_STORE = f"""
    WITH winners AS (
        FROM ({MEASUREMENT_ENTRIES})
        WHERE pollutant IN ('NO2', 'O3')
            AND measured_at >= request_date - INTERVAL 15 HOUR AND measured_at < request_date + INTERVAL 9 HOUR
        QUALIFY row_number() OVER (
            PARTITION BY site_id, station_code, pollutant, measured_at ORDER BY response_id DESC, entry_no DESC) = 1),
    landed AS (
        SELECT site_id, request_date AS obs_date, avg(concentration) FILTER (pollutant = 'NO2') AS no2,
            avg(concentration) FILTER (pollutant = 'O3') AS o3
        FROM winners GROUP BY ALL HAVING count(concentration) > 0)
    FROM landed
    UNION ALL SELECT * EXCLUDE (arrival_id) FROM {LIVE_POLLUTION} ANTI JOIN landed USING (site_id, obs_date)"""

REFRESH_LAST_YEAR_CONTEXT = f"""
    SELECT *, dayname(obs_date) AS weekday
    FROM ({REFRESH_POLLUTION_STORE}) JOIN {to_rounded_archive_units(f"({REFRESH_WEATHER_STORE})")} USING (site_id, obs_date)
    WHERE {REFRESH_DAY} - obs_date BETWEEN 362 AND 372"""
