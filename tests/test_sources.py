"""Tests for readers, parsers and exports. The malformed files and response bodies are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import Observation

from plumecast.operators.columns import conform_columns
from plumecast.operators.combine import collect_station_means
from plumecast.operators.filters import drop_incomplete
from plumecast.sources import measurement_responses, station_files, weather_responses
from plumecast.sources.exports import read_csv, write_csv, write_report, write_wide_csv
from plumecast.sources.weather_archive import clean_weather
from tests.support import table, collect_sorted_tuples

BOTH_STATIONS_CSV = ";;;;;A;B\n;;µg/m³;Start;;;\n;;;20240101 00:00;;1;2\nEnd".encode(
    "iso-8859-1"
)
SECOND_STATION_CSV = b";;;;;B\r\n;;;2024-02-01T00:00:00+01:00;;3\r\n"


def test_values_map_to_stations_using_per_file_headers(spark):
    files = [
        (1, 7, "2024_01_O3.csv", BOTH_STATIONS_CSV),
        (2, 7, "2024_02_O3.csv", SECOND_STATION_CSV),
    ]
    hourly_df = station_files.parse_hourly_values(
        station_files.filter_accepted_files(table(spark, "station_files", *files))
    )
    assert collect_sorted_tuples(
        hourly_df, "line_no", "station_code", "local_time", "concentration"
    ) == [
        (2, "B", datetime(2024, 2, 1), 3.0),
        (3, "A", datetime(2024, 1, 1), 1.0),
        (3, "B", datetime(2024, 1, 1), 2.0),
    ]


def test_station_folder_is_read_as_station_files_table(spark, tmp_path):
    site_dir = tmp_path / "site_id=7"
    site_dir.mkdir()
    (site_dir / "2024_O3.csv").write_bytes(BOTH_STATIONS_CSV)
    (site_dir / "2024_O3 (1).csv").write_bytes(BOTH_STATIONS_CSV)
    for files_df in (
        station_files.read_station_folder(spark, str(tmp_path), site_id)
        for site_id in (None, 7)
    ):
        assert collect_sorted_tuples(
            station_files.audit_files(files_df), "site_id", "verdict"
        ) == [(7, "bad_name"), (7, "ok")]
    with pytest.raises(ValueError, match="site_id"):
        station_files.read_station_folder(spark, str(site_dir))


def test_skipped_files_and_lines_are_counted(spark, tmp_path):
    files_df = table(
        spark,
        "station_files",
        (1, 7, "2024_O3.csv", BOTH_STATIONS_CSV),
        (2, 7, "2009_O3.csv", BOTH_STATIONS_CSV),
    )
    totals = write_report(
        station_files.audit_files(files_df),
        str(tmp_path),
        "audit",
        **station_files.build_skip_aggregates(),
    )
    assert totals == {"rows": 2, "skipped_files": 1, "skipped_lines": 2}


def test_clean_weather_supports_open_ended_date_ranges(spark):
    archive_df = table(
        spark,
        "weather_archive",
        (1, 1, 20100101),
        (1, 1, 20200101),
        (1, 1, 20300101),
        (1, 1, 20301301),
    )
    assert [
        day.year
        for (day,) in collect_sorted_tuples(
            clean_weather(archive_df, start=None), "obs_date"
        )
    ] == [2010, 2020]
    assert [
        day.year
        for (day,) in collect_sorted_tuples(
            clean_weather(archive_df, end=None), "obs_date"
        )
    ] == [2020, 2030]


def test_weather_parser_resolves_columns_by_name_and_handles_quoted_commas(spark):
    body = 'place,temp,datetime\n"Town, North",7.5,2025-09-24\n\n5" rain,x,2025-09-25\nshort\n'
    lines_df = weather_responses.parse_lines(
        table(spark, "weather_responses", (1, 1, None, 200, body))
    )
    valid_rows = collect_sorted_tuples(
        weather_responses.get_valid_lines(lines_df),
        "line_no",
        "obs_date",
        "temp_c",
        "humidity",
    )
    assert valid_rows == [
        (2, date(2025, 9, 24), 7.5, None),
        (4, date(2025, 9, 25), None, None),
    ]
    assert collect_sorted_tuples(
        weather_responses.get_rejected_lines(lines_df), "line_no", "problem"
    ) == [(5, "bad_date")]


def parse_response_bodies(spark, *bodies):
    rows = [
        (response_id, 1, "A", "NO2", date(2025, 9, 24), None, 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return measurement_responses.parse_entries(
        table(spark, "measurement_responses", *rows)
    )


def test_keeps_duplicate_and_negative_measurements(spark):
    entries_df = parse_response_bodies(
        spark, ' {"data": [{"value": 7}, {"value": 7}, [], {"value": "-5"}]}\n'
    )
    actual = collect_sorted_tuples(
        measurement_responses.get_valid_entries(entries_df), "entry_no", "concentration"
    )
    assert actual == [(1, 7.0), (2, 7.0), (3, None), (4, -5.0)]


def test_response_body_must_be_single_well_formed_json_object(spark):
    valid_body = '{"data": [{"value": 1}]}'
    bodies = [
        valid_body[:-1],
        valid_body + "}",
        valid_body + "]",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    bodies += [
        '{"data": [{"value": NaN}]}',
        '{"data": [{"value": 1},]}',
        '{"data": 1}',
        "{}",
        "null",
        "",
        None,
    ]
    entries_df = parse_response_bodies(spark, *bodies)
    assert measurement_responses.get_valid_entries(entries_df).count() == 0
    assert collect_sorted_tuples(
        measurement_responses.get_rejected_responses(entries_df), "problem"
    ) == [("malformed",)] * len(bodies)


def test_csv_export_preserves_precision_and_overwrites_previous_export(spark, tmp_path):
    schema = "day date, value double, count bigint, note string"
    rows = [
        (date(2024, 2, 29), 0.1 + 0.2, 2**53 + 1, ' say "a,b" '),
        (date(2024, 3, 1), None, None, None),
    ]
    for _ in range(2):
        write_csv(table(spark, schema, *rows).repartition(2), str(tmp_path / "out"))
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path / "out"), schema)) == rows
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "out"), schema.replace("value", "other")
        ).collect()


def test_reads_external_csv_from_file_or_directory(spark, tmp_path):
    (tmp_path / "days.csv").write_text("day,value\n2024-01-01,1.5\n")
    for path in (tmp_path, tmp_path / "days.csv"):
        assert collect_sorted_tuples(
            read_csv(spark, str(path), "day date, value double")
        ) == [(date(2024, 1, 1), 1.5)]


def test_conform_columns_renames_reorders_and_reports_missing_columns(spark):
    df = table(spark, "extra int, temp int, id int", (0, 5, 1))
    conformed_df, missing_columns = conform_columns(
        df, "id bigint, temp_c double, wind double", {"temp": "temp_c"}
    )
    assert (conformed_df.collect(), missing_columns) == ([(1, 5.0, None)], ["wind"])


def test_wide_csv_is_partitioned_by_site_with_one_column_per_listed_station(
    spark, tmp_path
):
    schema = "site_id int, pollutant string, obs_date date, station_code string, mean_value double"
    means = [(1, 2, "a", 1.5), (1, 1, "B", -2.0), (1, 3, "a", None), (2, 1, "C", 3.0)]
    daily_df = table(
        spark,
        schema,
        *(
            (site_id, "O3", date(2024, 1, day), code, mean)
            for site_id, day, code, mean in means
        ),
    )
    stations_df = table(spark, "stations", ("a", 1), ("B", 1), ('x,"y"', 1), ("C", 2))
    station_means_df = collect_station_means(daily_df, stations_df)
    write_wide_csv(
        station_means_df,
        str(tmp_path),
        ["site_id", "pollutant"],
        "obs_date",
        "station_codes",
        "station_means",
    )
    assert [
        file.read_text()
        for file in sorted(tmp_path.glob("site_id=*/pollutant=O3/*.csv"))
    ] == [
        'obs_date,B,a,"x,""y"""\n2024-01-01,-2.0,,\n2024-01-02,,1.5,\n2024-01-03,,,\n',
        "obs_date,C\n2024-01-01,3.0\n",
    ]


def test_station_is_reported_absent_only_if_missing_from_all_files_in_delivery(spark):
    contents = [
        (2024, BOTH_STATIONS_CSV),
        (2024, b";;;;;C;"),
        (2023, SECOND_STATION_CSV),
    ]
    files = [
        (file_id, 7, f"{year}_O3.csv", content)
        for file_id, (year, content) in enumerate(contents)
    ]
    accepted_df = station_files.filter_accepted_files(
        table(spark, "station_files", *files)
    )
    mismatches_df = station_files.find_header_mismatches(
        accepted_df, table(spark, "stations", ("A", 8), ("B", 7), ("C", 7))
    )
    assert collect_sorted_tuples(mismatches_df) == [
        (7, "2023_O3.csv", "C", "absent"),
        (7, "2024_O3.csv", "A", "unwanted"),
    ]


def test_double_encoded_json_entry_is_not_parsed_as_reading(spark):
    entry = {"station_number": "back\\slash", "value": 5}
    body = json.dumps({"data": [json.dumps(entry), entry, None, 7]})
    responses_df = table(
        spark, "measurement_responses", (1, 1, "A", "NO2", None, None, 200, body)
    )
    actual = collect_sorted_tuples(
        measurement_responses.parse_entries(responses_df),
        "entry_no",
        "station_number",
        "concentration",
    )
    assert actual == [
        (1, None, None),
        (2, "back\\slash", 5.0),
        (3, None, None),
        (4, None, None),
    ]


def test_incomplete_rows_are_dropped_and_counted(spark):
    df = table(spark, "a int, b string", (1, "x"), (1, None), ())
    observation = Observation()
    assert drop_incomplete(df, counts=observation).collect() == [(1, "x")]
    assert observation.get == {"n_rows": 3, "n_dropped": 2}
