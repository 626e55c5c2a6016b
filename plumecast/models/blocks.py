"""Store training rows as distributed matrix blocks for iterative solvers that make many passes over the data.

Blocks are held in an RDD, like MLlib's instances, so a pass needs no query planning or row conversion, and its results
are aggregated with ``treeReduce``.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, size, xxhash64

from plumecast.domain import SITE_DAY_KEY
from plumecast.runtime import distribute_package

BLOCK_ROWS = 32_768

_TREE_REDUCE_FAN_IN = 16
_TASKS_PER_CORE = 2


class NoRowsError(ValueError):
    """Raised when there are no rows to build blocks from."""


class Block(NamedTuple):
    """A batch of rows stored as a feature matrix ``x`` and a target matrix ``y``.

    ``fold`` marks rows that may be held out from training, and ``key`` is a hash of each row's site and day.
    """

    index: int
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    key: np.ndarray


def as_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column of arrays. This is the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def chunk_slices(length: int, chunk_size: int) -> list[slice]:
    """Split a range into consecutive slices, for work that runs faster when its arrays fit in the CPU cache."""
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


def add(left: Any, right: Any) -> Any:
    """Add two results of the same shape element-wise: numbers, arrays, or lists and tuples of them."""
    if not isinstance(left, list | tuple):
        return left + right
    sums = [add(a, b) for a, b in zip(left, right, strict=True)]
    return left._make(sums) if hasattr(left, "_make") else sums


def tree_reduce[T](results: RDD[T], merge: Callable[[T, T], T] = add) -> T:
    """Merge per-block results with ``treeReduce``, choosing a depth that bounds the fan-in of each step."""
    depth = max(
        1, math.ceil(math.log(max(results.getNumPartitions(), 1), _TREE_REDUCE_FAN_IN))
    )
    return results.treeReduce(merge, depth)


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = as_matrix(batch["features"])
            y = as_matrix(batch["targets"])
            block = Block(
                TaskContext.get().partitionId(),
                x,
                y,
                batch["fold"].to_numpy(),
                batch["key"].to_numpy(),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def _serialize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield from _serialize_batches([pa.concat_batches(batches)])


def _to_blocks(rows: DataFrame, serialize: Callable) -> RDD[Block]:
    distribute_package(rows.sparkSession)
    key = xxhash64(*SITE_DAY_KEY).alias("key")
    serialized_df = rows.select("features", "targets", "fold", key).mapInArrow(
        serialize, "block binary"
    )
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _ensure_fold_column(rows: DataFrame) -> DataFrame:
    return rows if "fold" in rows.columns else rows.withColumn("fold", lit(0))


def stream_blocks(rows: DataFrame) -> RDD[Block]:
    """Build one block per Arrow batch without repartitioning. This avoids a shuffle and caching for a single pass."""
    return _to_blocks(_ensure_fold_column(rows), _serialize_batches)


# Takes the ``fold`` and ``key`` arrays of a block and selects the rows to keep.
type RowFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """A dataset in size-bounded blocks indexed from 0. ``n_blocks`` is the number of full-size blocks it would need."""

    spark: SparkSession
    rdd: RDD[Block]
    fold_sizes: dict[int, int]
    n_features: int
    n_outputs: int
    n_blocks: int

    @property
    def n_rows(self) -> int:
        """The total number of rows across all blocks."""
        return sum(self.fold_sizes.values())

    def total[T](self, summarize: Callable[[Block], T]) -> T:
        """Sum ``summarize(block)`` over all blocks in a single pass."""
        return tree_reduce(self.rdd.map(summarize))

    def where(self, row_filter: RowFilter) -> RDD[Block]:
        """Return blocks containing only the rows selected by ``row_filter``."""

        def filter_block(block: Block) -> Block:
            mask = row_filter(block.fold, block.key)
            return Block(block.index, *(values[mask] for values in block[1:]))

        # Each task pre-aggregates its blocks' results, so fewer tasks send less data. A second task per core balances
        # the load, but is not worth it if ``tree_reduce`` would then have to shuffle all the results.
        n_cores = self.rdd.context.defaultParallelism
        n_tasks = min(self.rdd.getNumPartitions(), _TASKS_PER_CORE * n_cores)
        return self.rdd.coalesce(
            n_tasks if n_tasks <= _TREE_REDUCE_FAN_IN else n_cores
        ).map(filter_block)


class RandomBlocks(Blocks):
    """Cached blocks of randomly assigned rows. Each block is an unbiased sample of the dataset."""


@contextmanager
def random_blocks(
    rows: DataFrame,
    seed: int = 0,
    max_rows: int = BLOCK_ROWS,
    shape: tuple[int, int, int] | None = None,
) -> Iterator[RandomBlocks]:
    """Shuffle rows of ``features``, ``targets`` and optional ``fold`` into blocks, cached until the context exits.

    A hash of each row's site and day determines its block and position, so a large site cannot cause skew and a block
    lost with its executor is recomputed identically. The block count is the smallest that keeps each block at roughly
    ``max_rows`` or fewer, so the blocks, and any model fitted on them, are reproducible on any cluster.

    For data without folds, passing ``shape`` (rows, features, targets) skips the pass that would compute it.
    """
    rows = _ensure_fold_column(rows)
    size_aggs = F.count("*"), first(size("features")), first(size("targets"))
    fold_stats = (
        [(0, *shape)] if shape else rows.groupBy("fold").agg(*size_aggs).collect()
    )
    if not any(count for _, count, _, _ in fold_stats):
        raise NoRowsError("there are no rows to put into blocks")
    fold_sizes = {fold: count for fold, count, _, _ in fold_stats}
    n_blocks = math.ceil(sum(fold_sizes.values()) / max_rows)

    shuffle_key = xxhash64(*SITE_DAY_KEY, lit(seed))
    blocks = _to_blocks(
        rows.repartition(n_blocks, shuffle_key).sortWithinPartitions(
            shuffle_key, *SITE_DAY_KEY
        ),
        _serialize_partition,
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield RandomBlocks(
            rows.sparkSession, blocks, fold_sizes, *fold_stats[0][2:], n_blocks
        )
    finally:
        blocks.unpersist()
