"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    transform,
)

from plumecast.runtime import checkpoint_dataframe, resolve_output_dir
from plumecast.sources.files import Location

WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_FILE = 8 * 2**20
_HASH_TABLE_BYTES_PER_ROW = 48
_HASH_RANGE_BITS = 12
_NULL_BITMAP_WORD = 2**63 - 1

# Intermediate tables written so far by the current operator.
_written_tables: ContextVar[list[Location]] = ContextVar("written_tables")


def text_or_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def materialize(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared directory and read it back.

    Like a checkpoint, the table survives executor loss. Unlike a checkpoint, it supports column pruning and gives the
    optimizer accurate size statistics, whereas estimates would grow with every join in a loop.

    ``like`` is a materialized table of similar or larger size. If given, the output is coalesced based on that size and
    the cluster's core count, to avoid writing one small file per shuffle partition.
    """
    spark = rows.sparkSession
    if like is not None:
        rows = rows.coalesce(estimate_task_count(like, _BYTES_PER_FILE))
    output_dir = resolve_output_dir(spark, None)
    rows.write.parquet(output_dir, compression="zstd")
    _written_tables.get([]).append(Location(spark, output_dir))
    return spark.read.schema(rows.schema).parquet(output_dir)


def estimate_task_count(table: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks from a materialized table's size on disk, with at least one task per core."""
    spark = table.sparkSession
    input_dirs = {unquote(file).rpartition("/")[0] for file in table.inputFiles()}
    total_bytes = sum(Location(spark, input_dir).size() for input_dir in input_dirs)
    return max(total_bytes // bytes_per_task, spark.sparkContext.defaultParallelism)


def releasing_tables[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to delete, on return, the tables it wrote with ``materialize`` that its result does not read."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        token = _written_tables.set(intermediate_tables := [])
        try:
            result = operator(*args, **kwargs)
        finally:
            _written_tables.reset(token)
        referenced_dirs = {file.split("/")[-2] for file in result.inputFiles()}
        for table in intermediate_tables:
            if table.path.rpartition("/")[2] in referenced_dirs:
                _written_tables.get([]).append(table)
            else:
                table.delete()
        return result

    return wrapper


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and broadcast it if its measured size is within ``MAX_BROADCAST_BYTES``.

    Larger inputs use a sort-merge join. Because the input is checkpointed, Spark can split that join's skewed partitions.
    """
    rows = checkpoint_dataframe(rows)
    return broadcast(rows) if _fits_broadcast(rows) else rows.hint("merge")


def _fits_broadcast(rows: DataFrame) -> bool:
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_TABLE_BYTES_PER_ROW
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def filter_by_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Keep the rows whose integer id appears in the single column of ``ids`` (a null-safe semi join)."""
    return _filter_by_bitmap(
        rows, id_column, broadcast_if_small(_build_id_bitmap(ids)), listed=True
    )


def exclude_by_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows that ``filter_by_ids`` would drop (a null-safe anti join)."""
    return _filter_by_bitmap(
        rows, id_column, broadcast_if_small(_build_id_bitmap(ids)), listed=False
    )


def split_by_id(
    rows: DataFrame, id_column: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``ids`` and the rest, which can then bypass a join on those ids.

    The split never shuffles ``rows``: if ``ids`` is too large to broadcast, all rows are returned in the first DataFrame.
    """
    bitmap = checkpoint_dataframe(_build_id_bitmap(ids))
    if not _fits_broadcast(bitmap):
        return rows, rows.where(lit(False))
    matched, unmatched = (
        _filter_by_bitmap(rows, id_column, broadcast(bitmap), listed)
        for listed in (True, False)
    )
    return matched, unmatched


def _build_id_bitmap(ids: DataFrame) -> DataFrame:
    """Pack ids into a bitmap of 64 per row, so that tens of millions can be broadcast to avoid shuffling the text."""
    word_index, bit_index = _bitmap_position(ids.columns[0])
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    return ids.groupBy(word_index.alias("word")).agg(bits.alias("bits"))


def _bitmap_position(id_column: str) -> tuple[Column, Column]:
    id_value = col(id_column).cast("long")
    word_index = coalesce(shiftright(id_value, 6), lit(_NULL_BITMAP_WORD))
    return word_index, coalesce(id_value.bitwiseAND(63), lit(0)).cast("int")


def _filter_by_bitmap(
    rows: DataFrame, id_column: str, bitmap: DataFrame, listed: bool
) -> DataFrame:
    word_column = unique_column_name(rows, "word")
    bits_column = unique_column_name(rows, "bits")
    word_index, bit_index = _bitmap_position(id_column)
    joined = rows.join(
        bitmap.toDF(word_column, bits_column), word_index == col(word_column), "left"
    )
    return joined.where(
        coalesce(getbit(bits_column, bit_index), lit(0)) == int(listed)
    ).drop(word_column, bits_column)


def hash_range_id(hash_value: Column) -> Column:
    """Map a 64-bit hash to one of 4,096 equal-width ranges, preserving sort order."""
    return shiftright(hash_value, 64 - _HASH_RANGE_BITS)


def with_range_partition_id(
    rows: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``rows`` and add the partition id as a column, checkpointing to keep the ids stable."""
    return checkpoint_dataframe(
        rows.repartitionByRange(*order).withColumn(name, spark_partition_id())
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    *,
    ranges: str,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, without moving a whole group into one task.

    Rows are ordered by the ``ranges`` column, which splits each group into a bounded number of partitions, and then by
    ``order``. Each partition is summed independently and offset by the total of the preceding partitions.
    """
    partition_column, total_column, offset_column = (
        unique_column_name(rows, base_name) for base_name in ("part", "total", "offset")
    )
    partition_key = struct(*groups, ranges).alias(partition_column)
    group_window = (
        Window.partitionBy(*groups)
        .orderBy(ranges)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        rows.groupBy(*groups, ranges)
        .agg(F.sum(amount).alias(total_column))
        .select(
            partition_key,
            (F.sum(total_column).over(group_window) - col(total_column)).alias(
                offset_column
            ),
        )
    )
    partition_window = (
        Window.partitionBy(partition_column)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.select("*", partition_key)
        .join(offsets.hint("shuffle_hash"), partition_column)
        .withColumn(
            name, col(offset_column) + F.sum(amount).over(partition_window) - amount
        )
        .drop(partition_column, offset_column)
    )
