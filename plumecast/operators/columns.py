"""Schema conformance, type coercion and column reshaping."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, lit, stack, struct
from pyspark.sql.types import StructType

from plumecast.domain import POLLUTANT_COLUMNS, POLLUTANTS, SITE_DAY_KEY
from plumecast.functions import ColumnLike, alias_columns
from plumecast.functions.numbers import parse_number, parse_whole_number


def conform_columns(
    df: DataFrame, schema: str, renames: Mapping[str, str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Rename, cast and reorder columns to match ``schema``, dropping any others.

    Schema columns missing from ``df`` are filled with null. Their names are returned along with the DataFrame.
    """
    df = df.withColumnsRenamed(dict(renames or {}))
    fields = StructType.fromDDL(schema).fields
    missing_columns = [field.name for field in fields if field.name not in df.columns]
    cast_cols = {
        f.name: (lit(None) if f.name in missing_columns else col(f.name)).cast(
            f.dataType
        )
        for f in fields
    }
    return df.select(*alias_columns(cast_cols)), missing_columns


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], *, whole: bool = False
) -> DataFrame:
    """Parse string columns as doubles, or as bigints if ``whole`` is set. Non-numeric values become null."""
    parse = parse_whole_number if whole else parse_number
    return df.withColumns({name: parse(name) for name in columns})


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Mapping[str, ColumnLike],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry in ``value_columns``, keeping nulls.

    Unlike ``DataFrame.unpivot``, this preserves the partitioning, so a later window or aggregate needs no shuffle.
    """
    stack_args = [
        arg for name, column in value_columns.items() for arg in (lit(name), column)
    ]
    return df.select(
        *id_columns,
        stack(lit(len(value_columns)), *stack_args).alias(var_name, value_name)
    )


def unpivot_pollutants(
    daily_df: DataFrame, id_columns: Sequence[str] = SITE_DAY_KEY
) -> DataFrame:
    """Unpivot the ``no2`` and ``o3`` columns into rows of ``pollutant`` and ``concentration``."""
    melted_df = melt(
        daily_df,
        id_columns,
        dict(zip(POLLUTANTS, POLLUTANT_COLUMNS, strict=True)),
        "pollutant",
        "concentration",
    )
    return melted_df.select(
        id_columns[0], "pollutant", *id_columns[1:], "concentration"
    )


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Aggregate every column with ``agg_fn(column)`` in a single pass, returning one row per group and ``measure``."""
    summary_structs = [
        struct(lit(name).alias("measure"), *alias_columns(agg_fn(name)))
        for name in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*summary_structs).alias("summaries"))
        .select(*keys, inline_outer("summaries"))
    )
