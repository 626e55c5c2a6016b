"""Strict parsers for the feeds' date and time formats. Invalid values return null instead of rolling over."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    hour,
    lit,
    substr,
    timestamp_add,
    unix_date,
    when,
)

from plumecast.domain import SERVICE_DAY_END_HOUR
from plumecast.functions import ColumnLike, as_column

_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DATE}T{_HOUR_MINUTE}:[0-5]\d"
_COMPACT_TIME = rf"{_YEAR}\d{{4}} {_HOUR_MINUTE}"
_OFFSET = rf"(?:Z|[+-]{_HOUR_MINUTE})"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def _compact_to_iso_date(compact: Column) -> Column:
    return concat_ws(
        "-", compact.substr(1, 4), compact.substr(5, 2), substr(compact, lit(7))
    )


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    text = as_column(text)
    return when(_is_full_match(text, _ISO_DATE), text.try_cast("date"))


def parse_compact_date(value: ColumnLike) -> Column:
    """Parse a ``yyyyMMdd`` number or string as a date."""
    return parse_iso_date(_compact_to_iso_date(as_column(value).cast("string")))


def parse_local_time(text: ColumnLike) -> Column:
    """Parse a ``yyyyMMdd HH:mm`` or ISO 8601 string as a local ``timestamp_ntz``, ignoring any UTC offset."""
    text = as_column(text)
    iso_text = when(
        _is_full_match(text, _COMPACT_TIME), _compact_to_iso_date(text)
    ).when(_is_full_match(text, f"{_ISO_TIME}{_OFFSET}?"), text.substr(1, 19))
    return iso_text.try_cast("timestamp_ntz")


def parse_utc_time(text: ColumnLike) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` or an offset as a ``timestamp_ntz`` in UTC."""
    text = as_column(text)
    local_ts = when(
        _is_full_match(text, _ISO_TIME + _OFFSET), text.substr(1, 19)
    ).try_cast("timestamp_ntz")
    sign = text.substr(20, 1)
    minutes = text.substr(21, 2).try_cast("int") * 60 + text.substr(24, 2).try_cast(
        "int"
    )
    return timestamp_add(
        "MINUTE",
        when(sign == "+", -minutes).when(sign == "-", minutes).otherwise(0),
        local_ts,
    )


def service_date(time: ColumnLike) -> Column:
    """Map a UTC timestamp to its service day, which spans 09:00 the previous day (inclusive) to 09:00 (exclusive)."""
    return timestamp_add("HOUR", lit(24 - SERVICE_DAY_END_HOUR), time).cast("date")


def service_day_end(day: ColumnLike) -> Column:
    """Return the UTC timestamp at which a service day ends."""
    return timestamp_add(
        "HOUR", lit(SERVICE_DAY_END_HOUR), as_column(day).cast("timestamp_ntz")
    )


def hours_since_epoch(time: ColumnLike) -> Column:
    """Return the number of wall-clock hours from 1970-01-01 to a timestamp, rounded down."""
    return unix_date(as_column(time).cast("date")).cast("bigint") * 24 + hour(time)
