"""Calendar fields derived from a date, and their encodings as model features."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, date_add, element_at, get, lit, sin, year

from plumecast.functions import ColumnLike, as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
CYCLICAL_FIELDS = ("weekday_sin", "weekday_cos", "month_sin", "month_cos")


def weekday_name(day: ColumnLike) -> Column:
    """Return the full English weekday name."""
    return get(lit(list(WEEKDAY_NAMES)), F.weekday(day))


def week_end(day: ColumnLike) -> Column:
    """Return the last day (Sunday) of the Monday-to-Sunday week containing ``day``."""
    return date_add(day, 6 - F.weekday(day))


def calendar_fields(day: ColumnLike) -> dict[str, Column]:
    """Return numeric and string columns for a date's weekday (Monday is 0), month and year."""
    return {
        "weekday_no": F.weekday(day),
        "weekday_name": weekday_name(day),
        "month_no": F.month(day),
        "month_name": element_at(lit(list(MONTH_NAMES)), F.month(day)),
        "year_no": year(day),
        "iso_date": as_column(day).cast("string"),
    }


def cyclical_fields(day: ColumnLike) -> dict[str, Column]:
    """Encode weekday and month as sine/cosine pairs, so Sunday is adjacent to Monday and December to January."""
    angles = {
        "weekday": math.tau * F.weekday(day) / 7,
        "month": math.tau * (F.month(day) - 1) / 12,
    }
    trig_funcs = {"sin": sin, "cos": cos}
    return {
        f"{field}_{name}": func(angle)
        for field, angle in angles.items()
        for name, func in trig_funcs.items()
    }


def one_hot_fields(day: ColumnLike) -> dict[str, Column]:
    """One-hot encode weekday and month as 0/1 indicator columns."""
    weekday, month = F.weekday(day), F.month(day)
    flags = {
        f"weekday_{name.lower()}": weekday == number
        for number, name in enumerate(WEEKDAY_NAMES)
    }
    flags |= {f"month_{number}": month == number for number in range(1, 13)}
    return {name: flag.cast("int") for name, flag in flags.items()}
