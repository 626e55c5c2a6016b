"""DuckDB SQL reference queries for ``plans.archive``."""

from plumecast.plans.common_sql import (
    TIME_OF_DAY_PATTERN,
    HISTORY,
    WEATHER,
    cut,
    render_each,
    number,
)

_FILES = r"""(
    SELECT file_id, site_id, file_name, nullif(name.pollutant, '') AS pollutant,
        try_cast(name.year AS INT) AS file_year, try_cast(name.month AS INT) AS file_month,
        regexp_split_to_array(coalesce(list_aggregate(
            list_transform(regexp_extract_all(hex(file_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)),
            'string_agg', ''), ''), '\r?\n') AS lines
    FROM (
        SELECT *,
            regexp_extract(file_name, '^(\d{4})(?:_(\d\d))?_(NO2|O3)\.csv$', ['year', 'month', 'pollutant'])
                AS name
        FROM station_files))"""

_LINES = rf"""(
    SELECT *, CASE
        WHEN line_no = 1 THEN NULL
        WHEN regexp_full_match(cells[4], '\d{{8}} {TIME_OF_DAY_PATTERN}') THEN try_strptime(cells[4], '%Y%m%d %H:%M')
        WHEN regexp_full_match(cells[4], '\d{{4}}-\d\d-\d\dT{TIME_OF_DAY_PATTERN}:[0-5]\d(Z|[+-]{TIME_OF_DAY_PATTERN})?')
            THEN try_strptime(left(cells[4], 19), '%Y-%m-%dT%H:%M:%S') END AS local_time
    FROM (
        SELECT *, string_split(line, ';') AS cells
        FROM (SELECT * EXCLUDE (lines), string_split(lines[1], ';') AS header, unnest(lines) AS line,
            generate_subscripts(lines, 1) AS line_no FROM {_FILES})))"""

SCAN_STATION_ARCHIVE = f"""
    SELECT file_id, line_no, station_code, site_id, pollutant, local_time, {number("cells[place]")} AS concentration
    FROM (SELECT *, unnest(header) AS station_code, generate_subscripts(header, 1) AS place
        FROM {_LINES} WHERE file_year >= 2011 AND local_time IS NOT NULL)
    JOIN stations USING (site_id, station_code) WHERE place >= 6"""

STATION_FILE_AUDIT = f"""
    SELECT file_id, site_id,
        CASE WHEN pollutant IS NULL THEN 'bad_name' WHEN file_year < 2011 THEN 'too_old'
            WHEN count(local_time) = 0 THEN 'no_data' ELSE 'ok' END AS verdict,
        pollutant, file_year, file_month, count(nullif(line, '')) AS n_lines, count(local_time) AS n_data_lines,
        count(DISTINCT local_time) AS n_times, min(local_time) AS first_time, max(local_time) AS last_time
    FROM {_LINES} GROUP BY file_id, site_id, pollutant, file_year, file_month"""

ABSENT_STATION_COLUMNS = f"""
    WITH files AS (SELECT * FROM {_FILES} WHERE file_year >= 2011),
    held AS (
        SELECT * FROM (SELECT site_id, file_name, unnest(string_split(lines[1], ';')[6:]) AS station_code FROM files)
        WHERE station_code <> ''),
    wanted AS (SELECT site_id, file_name, station_code FROM files JOIN stations USING (site_id))
    SELECT *, 'absent' AS problem FROM (FROM wanted EXCEPT FROM held)
    UNION ALL SELECT *, 'unwanted' FROM (FROM held EXCEPT FROM wanted)"""

CLEAN_WEATHER_ARCHIVE = f"""
    SELECT DISTINCT site_id, obs_date, {render_each(cut(number("{0}")) + " AS {0}", WEATHER)}, dayname(obs_date) AS weekday
    FROM (SELECT *, try_strptime(yyyymmdd::VARCHAR, '%Y%m%d')::DATE AS obs_date FROM weather_archive)
    WHERE obs_date IS NOT NULL AND yyyymmdd BETWEEN 20110101 AND 20240630"""

ARCHIVE_STATION_DAYS = f"""
    SELECT site_id, station_code, pollutant, local_time::DATE AS obs_date, count(concentration) AS n_values,
        avg(concentration) AS mean_value
    FROM ({SCAN_STATION_ARCHIVE}) GROUP BY ALL"""

INGEST_ARCHIVE = f"""
    SELECT * FROM (
        SELECT site_id, obs_date, avg(mean_value) FILTER (pollutant = 'NO2') AS no2,
            avg(mean_value) FILTER (pollutant = 'O3') AS o3
        FROM ({ARCHIVE_STATION_DAYS}) GROUP BY ALL)
    FULL JOIN ({CLEAN_WEATHER_ARCHIVE}) USING (site_id, obs_date)"""

MERGE_ARCHIVE_INTO_HISTORY = f"""
    WITH delivered AS (SELECT * EXCLUDE (weekday) FROM ({INGEST_ARCHIVE}))
    SELECT *, 'kept' AS origin FROM {HISTORY} ANTI JOIN delivered USING (site_id, obs_date)
    UNION ALL SELECT *, 'replaced' FROM delivered SEMI JOIN daily_history USING (site_id, obs_date)
    UNION ALL SELECT *, 'added' FROM delivered ANTI JOIN daily_history USING (site_id, obs_date)"""

HISTORY_WITH_WEEKDAY = f"SELECT *, dayname(obs_date) AS weekday FROM {HISTORY}"

EXPORT_BY_STATION_TABLES = f"""
    WITH means AS ({ARCHIVE_STATION_DAYS})
    SELECT site_id, pollutant, obs_date, list(station_code ORDER BY station_code) AS station_codes,
        list(mean_value ORDER BY station_code) AS station_means
    FROM (SELECT DISTINCT site_id, pollutant, obs_date FROM means)
    JOIN (SELECT DISTINCT site_id, station_code FROM stations) USING (site_id)
    LEFT JOIN means USING (site_id, pollutant, obs_date, station_code) GROUP BY ALL"""
