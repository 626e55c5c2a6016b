"""Descriptive statistics for daily measurements."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from plumecast.domain import MEASUREMENT_COLUMNS, SITE_KEY
from plumecast.operators.columns import summarize_columns
from plumecast.operators.series import last_day_covered, expanding_window


def compute_column_stats(
    df: DataFrame,
    columns: Sequence[str] = MEASUREMENT_COLUMNS,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Compute the count, sample standard deviation, sample variance, minimum and maximum of each column per group."""

    def build_aggregates(name: str) -> dict[str, Column]:
        count = F.count(name)
        min_value = F.min(name)
        max_value = F.max(name)
        # Merging partial variances introduces floating-point error, but a constant column must give exactly 0.
        variance = when(min_value < max_value, var_samp(name)).when(count > 1, 0.0)
        return {
            "n_values": count,
            "std_dev": sqrt(variance),
            "variance": variance,
            "min_value": min_value.cast("double"),
            "max_value": max_value.cast("double"),
        }

    return summarize_columns(df, keys, columns, build_aggregates)


def compute_correlations(
    df: DataFrame,
    columns: Sequence[str] = MEASUREMENT_COLUMNS,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Compute the Pearson correlation matrix of the columns per group, in long format.

    Each pair uses the rows where both columns are non-null, and its correlation is null if either is constant on those
    rows. Only the upper triangle of the matrix is computed, and only its partial aggregates are shuffled.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, double(`{a}`), double(`{b}`)" for index, (a, b) in enumerate(pairs)
    )
    pair_values = df.selectExpr(
        *keys, f"stack({len(pairs)}, {stack_args}) AS (cell, a, b)"
    ).selectExpr(
        *keys, "cell", "if(b IS NULL, NULL, a) AS x", "if(a IS NULL, NULL, b) AS y"
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    upper_triangle = pair_values.groupBy(*keys, "cell").agg(
        F.count("x").alias("n_days"), when(both_vary, pearson).alias("pearson")
    )
    symmetric_pairs = ", ".join(
        "array("
        + ", ".join(
            f"struct('{a}', '{b}')" for a, b in dict.fromkeys([pair, pair[::-1]])
        )
        + ")"
        for pair in pairs
    )
    return upper_triangle.selectExpr(
        *keys,
        f"inline(array({symmetric_pairs})[cell]) AS (measure_a, measure_b)",
        "n_days",
        "if(abs(pearson) > 1 - 1e-14, signum(pearson), pearson) AS correlation",
    )


def summarize_missing_days(
    daily: DataFrame,
    columns: Sequence[str] = MEASUREMENT_COLUMNS,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Report the number of missing days, the first and last missing dates, and the longest gap per series and column.

    A date with no row counts as missing in every column. Such dates are counted arithmetically, without adding rows.
    """
    day = col("obs_date")
    interval_end = col("_until")
    window = expanding_window(keys)
    day_before_start = date_sub(F.min(day).over(window), 1)
    last_seen = {
        f"_{name}_seen": coalesce(
            F.max(when(col(name).isNotNull(), day)).over(window), day_before_start
        )
        for name in columns
    }
    intervals = daily.withColumns({"_until": last_day_covered(keys), **last_seen})
    n_days = (datediff(F.max(day), F.min(day)) + 1).cast("bigint")
    n_absent = n_days - F.count("*")
    first_absent_day = when(interval_end > day, date_add(day, 1))

    def build_aggregates(name: str) -> dict[str, Column]:
        gap_length = datediff(interval_end, f"_{name}_seen")
        return {
            "n_days": n_days,
            "n_absent": n_absent,
            "n_missing": n_days - F.count(name),
            "first_missing": F.min(
                when(col(name).isNull(), day).otherwise(first_absent_day)
            ),
            "last_missing": F.max(when(gap_length > 0, interval_end)),
            "longest_gap": F.max(gap_length).cast("bigint"),
        }

    return summarize_columns(intervals, keys, columns, build_aggregates)


def compute_drift(
    live: DataFrame, history: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Compare each site's few days of ``live`` data with its ``history``, per measure.

    ``shift`` is the difference in means divided by the historical standard deviation, and ``n_outside`` counts the live
    values outside the historical range.
    """

    def build_history_aggregates(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        moments = {
            "n_history": F.count(value),
            "history_mean": avg(value),
            "history_std": stddev_pop(value),
        }
        return moments | {"lowest": F.min(value), "highest": F.max(value)}

    def build_live_aggregates(name: str) -> dict[str, Column]:
        return {
            "n_live": F.count(name),
            "live_mean": avg(name),
            "values": collect_list(col(name).cast("double")),
        }

    history_min = col("lowest")
    history_max = col("highest")
    shift = try_divide(col("live_mean") - col("history_mean"), "history_std")
    n_outside = size(
        F.filter("values", lambda value: ~value.between(history_min, history_max))
    ).cast("bigint")
    return (
        summarize_columns(live, SITE_KEY, columns, build_live_aggregates)
        .join(
            summarize_columns(history, SITE_KEY, columns, build_history_aggregates),
            [*SITE_KEY, "measure"],
            "left",
        )
        .fillna({"n_history": 0})
        .withColumns(
            {
                "shift": when(history_min < history_max, shift),
                "n_outside": when(history_min.isNotNull(), n_outside),
            }
        )
        .select(
            *SITE_KEY,
            "measure",
            *"n_live n_history live_mean history_mean history_std shift n_outside".split(),
        )
    )
