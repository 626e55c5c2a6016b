"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record is scored against every shard by hashing its key with the shard id, and goes to the highest-scoring shard.
Scores are independent across shards, so adding, removing or reweighting a shard only moves records into or out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from plumecast.llm.frames import (
    bind_once,
    hash_range_id,
    unique_column_name,
    with_exclusive_prefix_sum,
)

_N_ROUND_ROBIN_BUCKETS = 8


def rendezvous_shard(
    key: Column | str, weights: Sequence[float], seed: int = 0
) -> Column:
    """Return the zero-based shard id for a key. Shard ``i`` receives a share of keys proportional to ``weights[i]``.

    A weight of 0 disables a shard without renumbering the others. Null is hashed like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    active_shards = [shard for shard, weight in enumerate(weights) if weight]

    def select_shard(hashed_key: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(shard, hashed_key), 12) + 0.5
            ) / 2.0**52
            return struct((-weight / log(uniform)).alias("score"), shard.alias("shard"))

        return array_max(
            zip_with(
                lit(active_shards),
                lit([float(weights[shard]) for shard in active_shards]),
                score_shard,
            )
        )["shard"]

    return bind_once(xxhash64(lit(seed), key), select_shard)


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    *,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, contiguous position in a seeded random ordering of its shard.

    ``key_column`` is the shard key: either the id, or a column to co-locate rows by, such as the text or the host.
    Rows with the same id (including null) get distinct slots that are spread far apart. Existing ``shard`` and ``slot``
    columns are replaced, other columns pass through regardless of size, and empty input produces empty output.
    """
    hash_column, range_column, count_column = (
        unique_column_name(df, base_name) for base_name in ("draw", "range", "n_rows")
    )
    id_hash = xxhash64(lit("slot"), lit(seed), id_column)
    shard = rendezvous_shard(key_column, weights, seed)
    sharded = df.withColumns(
        {"shard": shard, hash_column: id_hash, range_column: hash_range_id(id_hash)}
    )
    ranked = with_exclusive_prefix_sum(
        sharded,
        "slot",
        lit(1),
        groups=["shard"],
        ranges=range_column,
        order=[hash_column],
    )
    shard_counts = sharded.groupBy("shard").agg(count("*").alias(count_column))
    assigned = ranked.join(broadcast(shard_counts), "shard").withColumn(
        "slot", _round_robin_position(col("slot"), col(count_column))
    )
    return assigned.drop(hash_column, range_column, count_column)


def _round_robin_position(rank: Column, n_rows: Column) -> Column:
    """Return a row's position after distributing ranks round-robin into buckets and concatenating the buckets.

    This separates rows with the same id, which would otherwise be adjacent.
    """
    bucket = rank % _N_ROUND_ROBIN_BUCKETS
    offset = floor(rank / _N_ROUND_ROBIN_BUCKETS)
    return (
        bucket * floor(n_rows / _N_ROUND_ROBIN_BUCKETS)
        + least(bucket, n_rows % _N_ROUND_ROBIN_BUCKETS)
        + offset
    )


def find_moved_rows(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    *,
    key_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that move when the weights or shard count change, with ``from_shard`` and ``to_shard``."""
    weights_by_column = {"from_shard": old_weights, "to_shard": new_weights}
    with_shards = df.withColumns(
        {
            name: rendezvous_shard(key_column, weights, seed)
            for name, weights in weights_by_column.items()
        }
    )
    return with_shards.where(col("from_shard") != col("to_shard"))


def write_shards(
    assigned: DataFrame, folder: str, *, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned as ``shard=S/part=P`` in slot order.

    If the input already has a ``part`` column, it is preserved and the partition directories are named ``_part=P``.
    """
    part_column = (
        unique_column_name(assigned, "part")
        if "part" in map(str.lower, assigned.columns)
        else "part"
    )
    with_part = assigned.withColumn(part_column, floor(col("slot") / rows_per_file))
    sorted_df = with_part.repartition("shard", part_column).sortWithinPartitions(
        "shard", part_column, "slot"
    )
    sorted_df.write.partitionBy("shard", part_column).parquet(folder)
