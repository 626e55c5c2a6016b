"""Edge-case rows for every input table. All data is synthetic, including the corrupted files and response bodies."""

import json
from datetime import date, datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow.parquet as pq

from plumecast.sources.tables import SCHEMAS, get_table_path
from tests.support import write_table

RECEIVED_AT = datetime(2025, 9, 24, 10)
TODAY = date(2025, 9, 24)


def _encode_file(*lines: str, end: str = "\n") -> bytes:
    return end.join(lines).encode("iso-8859-1")


def _make_response_body(*entries: object) -> str:
    return json.dumps({"data": list(entries)}, indent=1)


def _make_entry(measured_at: str, value: object) -> dict:
    return {
        "station_number": "Ä1",
        "formula": "NO2",
        "timestamp_measured": measured_at,
        "value": value,
    }


def _make_reading(
    row_id: int,
    measured_at: datetime | None,
    value: float | None,
    hours_late: float = 0,
    label="NO2",
) -> tuple:
    return (
        -row_id,
        1,
        "Ä1",
        label,
        measured_at,
        (measured_at or RECEIVED_AT) + timedelta(hours=hours_late),
        value,
    )


def _make_response(
    row_id: int, body: str | None, status: int | None = 200, label: str = "NO2"
) -> tuple:
    return -row_id, 1, "Ä1", label, TODAY, RECEIVED_AT, status, body


_NINE_AM = datetime(2025, 7, 1, 9)
_WEATHER_BODY = "\r\n".join(
    [
        "place,datetime,temp",
        '"a, ""b""",2025-09-24,"7.5"',
        "",
        "x,2025-02-30,1",
        "x,2025-09-23",
        "x,2025-09-24,1e1",
    ]
)

EDGE_CASE_ROWS = {
    "stations": [
        ("Ä1", 1, None),
        ("ä1", 1, "lower case "),
        ("SILENT", 2, "no data at all"),
    ],
    "station_files": [
        (-1, 1, "2024_NO2.csv", b""),
        (-2, 1, "2024_NO2.csv", _encode_file("<html>", "Not found", "</html>")),
        (
            -3,
            1,
            "2024_03_NO2.csv",
            _encode_file(
                ";;;20240101 00:00;;ä1;;SILENT;Ä1",
                ";;;20240310 02:30;;1;2;3; 4 ",
                ";;;20240310 02:30;;1;2;3;-4e1",
                ";;;2024-03-10T23:59:59-08:00;;1,5",
                ";;;2024-03-11T00:00:00Z;;NaN;;;Infinity",
                ";;;2024-03-11T00:00:60;;1;1;1;1",
                ";;;20240230 01:00;;1;1;1;1",
                ";;;20240311 24:00;;1;1;1;1",
                ";;; 20240311 01:00;;1;1;1;1",
                "",
                end="\r\n",
            ),
        ),
        (-4, 1, "2024_03_no2.csv", _encode_file(";;;;;Ä1", ";;;20240310 00:00;;1")),
        (-5, 1, "2010_O3.csv", _encode_file(";;;;;Ä1", ";;;20110101 00:00;;1")),
        (-6, 1, "2020_13_O3.csv", _encode_file(";;;;;Ä1", ";;;20200229 00:00;;.5")),
    ],
    "weather_archive": [
        *[(1, 9, 20240310, " 12", "12.9", "-12.9", "1e2", "1e30", "0x1F", "1d")] * 2,
        (1, 9, 20240230, "1"),
        (1, 9, 20101231, "1"),
        (1, 9, 20240630),
        (1, 9, 2024011, "1"),
    ],
    "daily_history": [
        (1, date(2019, 2, 28), 39.5, nan, 5),
        (1, date(2019, 12, 30), 40.5, 119.5, 5),
        (1, date(2019, 12, 31), 80.0, 240.0, 5),
        (1, date(2020, 1, 1), 80.0, -0.7, 5),
        (1, date(2020, 1, 2), 80.0, None, 5),
        (1, date(2020, 2, 29), -3.9, None, 5),
        (2, date(2020, 1, 5)),
    ],
    "hourly_readings": [
        *[_make_reading(9, _NINE_AM, 10.0)] * 2,
        _make_reading(8, _NINE_AM, nan),
        _make_reading(7, _NINE_AM - timedelta(microseconds=1), -5.0),
        *[_make_reading(6, _NINE_AM - timedelta(hours=1), 7.0, hours_late=25)] * 2,
        _make_reading(5, _NINE_AM - timedelta(hours=1), 8.0, hours_late=24.9),
        _make_reading(4, None, 1.0),
        _make_reading(3, _NINE_AM, 3.0, label="no2"),
    ],
    "feed_weather": [
        *[(-3, 1, date(2025, 9, 16), -0.55, 84.8, 0.25, 22.3, 1019.3, 0.05, 1e300)] * 2,
        (-2, 1, date(2025, 9, 20), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (-1, 1, date(2025, 9, 20), 2.5, nan, None, 0.0, 1018.5),
        (-4, 3, date(2025, 9, 25), 1.0),
    ],
    "feed_pollution": [
        *[(-3, 1, date(2025, 9, 16), -1.9, 0.0)] * 2,
        (-2, 1, date(2025, 9, 20), 1.0, 1.0),
        (-1, 1, date(2025, 9, 20), 39.6, nan),
        (-4, 1, date(2020, 12, 31), 1.0, 1.0),
        (-5, 1, date(2019, 12, 31), None, 2.0),
        (-6, 2, date(2024, 9, 27)),
    ],
    "weather_responses": [
        *[(-1, 1, RECEIVED_AT, 200, _WEATHER_BODY)] * 2,
        (-2, 1, RECEIVED_AT, 200, "datetime,temp\n2025-09-24,99"),
        (-3, 1, RECEIVED_AT, 200, "Datetime,temp\n2025-09-22,1"),
        (-4, 1, RECEIVED_AT, None, "datetime,temp\n2025-09-21,1"),
        (-5, 1, RECEIVED_AT, 200, None),
    ],
    "measurement_responses": [
        *[
            _make_response(
                1,
                _make_response_body(
                    _make_entry("2025-09-23T09:00:00Z", 7),
                    5,
                    None,
                    _make_entry("2025-09-24T10:59:59+02:00", " -5 "),
                    _make_entry("2025-09-24T05:30:00-03:30", 100),
                    _make_entry("2025-09-23T10:00:00Z", {"nested": 1}),
                    _make_entry("2025-09-23T11:00:00", True),
                    _make_entry("2025-09-31T11:00:00Z", "12,5"),
                    {},
                ),
            )
        ]
        * 2,
        _make_response(
            2,
            _make_response_body(
                _make_entry("2025-09-23T10:00:00Z", 50),
                _make_entry("2025-09-23T12:00:00Z", 1.5e1),
            ),
        ),
        _make_response(
            3, _make_response_body(_make_entry("2025-09-23T13:00:00Z", 1)) + " trailing"
        ),
        _make_response(
            4, _make_response_body(_make_entry("2025-09-23T14:00:00Z", 1))[:-1]
        ),
        _make_response(
            5, f"[{_make_response_body(_make_entry('2025-09-23T15:00:00Z', 1))}]"
        ),
        _make_response(6, '{"data": {"value": 1}}'),
        _make_response(7, _make_response_body()),
        _make_response(
            8, _make_response_body(_make_entry("2025-09-23T16:00:00Z", 1)), status=500
        ),
        _make_response(
            9, _make_response_body(_make_entry("2025-09-23T16:00:00Z", 1)), label="PM10"
        ),
    ],
    "forecast_history": [
        (1, "O3", date(2025, 9, 15), date(2025, 9, 16), 0.0),
        (1, "NO2", date(2025, 9, 14), date(2025, 9, 16), -4.0),
        (1, "NO2", date(2025, 9, 13), date(2025, 9, 16), nan),
        (1, "NO2", date(2025, 9, 23), date(2025, 9, 20), 5.0),
        (1, "PM10", date(2025, 9, 19), date(2025, 9, 20), 5.0),
        (4, "NO2", date(2025, 9, 23), date(2025, 9, 27), 5.0),
    ],
    "published_models": [],
    "saved_tree_models": [],
    "training_runs": [
        (-1, -1, None, RECEIVED_AT),
        (-2, -1, "all NaN", RECEIVED_AT, None, [], [nan] * 25, nan),
        (
            -4,
            -2,
            "tied",
            RECEIVED_AT,
            {"learning_rate": 1e-7},
            [None, nan],
            [nan, 1.0, *[1.0] * 20, 0.1],
            3.0,
        ),
        (
            -3,
            -2,
            "tied",
            RECEIVED_AT,
            {"layers": [1, None]},
            None,
            [1.0, None, *[2.0] * 19],
            1.0,
            0.5,
        ),
    ],
}


def write_tables_with_edge_cases(data_dir: str, folder: Path) -> None:
    """Copy each table from ``data_dir`` to ``folder`` and add its edge-case rows as a second Parquet file."""
    for name in SCHEMAS:
        write_table(
            folder, name, pq.read_table(get_table_path(data_dir, name)), "sample"
        )
        write_table(folder, name, EDGE_CASE_ROWS[name], "odd")
