"""Numeric parsing and conversion for dirty data. Invalid values return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, regexp_extract, rint, when

from plumecast.functions import ColumnLike, as_column

# Stricter than a cast, which would also accept "NaN", "Infinity", "1d" and hexadecimal notation.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null, since aggregates skip nulls but not NaN."""
    return nanvl(value, lit(None))


def parse_number(text: ColumnLike) -> Column:
    """Parse a decimal string as a finite double, ignoring leading and trailing whitespace."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def parse_whole_number(text: ColumnLike) -> Column:
    """Parse a string as a bigint, truncating toward zero. Input without an exponent keeps full integer precision."""
    integer_part = regexp_extract(text, r"^\s*([+-]?\d+)(\.\d*)?\s*\z", 1)
    return when(integer_part != "", integer_part.try_cast("bigint")).otherwise(
        truncate(parse_number(text))
    )


def truncate(value: ColumnLike) -> Column:
    """Truncate toward zero. NaN and values outside the bigint range return null."""
    value = as_column(value)
    return when(value < 2.0**63, value.try_cast("bigint"))


def round_half_even(value: ColumnLike) -> Column:
    """Round to the nearest bigint, with ties to even (banker's rounding)."""
    return truncate(rint(value))
