"""Deduplicate and upsert repeated, late and corrected rows. A later row replaces the whole row, nulls included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, max_by, struct, when

from plumecast.domain import SITE_DAY_KEY
from plumecast.runtime import repartition_by_size


def keep_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, sorted by ``order``. Rows that tie on key and order must be exact duplicates.

    Uses an aggregation rather than a window: with map-side partial aggregation, each task shuffles at most one row
    per key, however many versions the key has.
    """
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    latest_values = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(df.columns)


def deduplicate_daily_feed(feed: DataFrame) -> DataFrame:
    """Keep the latest arrival for each site and day."""
    return keep_latest_by_key(feed, SITE_DAY_KEY, ["arrival_id"]).drop("arrival_id")


def upsert_with_origin(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert, and label each row's ``origin`` as ``kept``, ``replaced`` or ``added``. Keys must be unique on each side.

    Partial aggregation cannot reduce rows with unique keys, so a large table is repartitioned before it is aggregated.
    """
    combined = stored.withColumn("_is_new", lit(False)).unionByName(
        incoming.withColumn("_is_new", lit(True))
    )
    latest_values = [
        max_by(name, "_is_new").alias(name)
        for name in stored.columns
        if name not in keys
    ]
    origin = (
        when(bool_and("_is_new"), "added")
        .when(bool_or("_is_new"), "replaced")
        .otherwise("kept")
    )
    return (
        repartition_by_size(combined, keys)
        .groupBy(*keys)
        .agg(*latest_values, origin.alias("origin"))
    )
