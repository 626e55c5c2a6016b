"""Centroid clustering in exact integers, with nearest centroids found by the threshold algorithm (Fagin et al., 2001).

The centroids are sorted once per dimension. A vector walks each of these lists outward from its own value, and takes
the exact distance of every centroid that it meets. A centroid that it has not met lies beyond the frontier in every
dimension, so the walk stops once the frontier's squared distances add up to strictly more than the best distance.

Vectors are never shuffled. A round is one pass that returns a count and a sum per cluster, merged in a tree, so a
cluster may hold any share of the rows. Nothing is rounded on the way, and the result is the same on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    greatest,
    lit,
    sha2,
)

from plumecast.llm.frames import unique_column_name
from plumecast.models.blocks import as_matrix, tree_reduce, chunk_slices
from plumecast.runtime import expect_short_tasks, distribute_package

_CELLS_PER_CHUNK = 2**15
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ClusterSettings:
    """Vectors have ``dimensions`` components, taken as ``floor(scale * x)``. ``seed`` picks the first centroids."""

    n_clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3

    def __post_init__(self) -> None:
        if min(self.n_clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                "n_clusters, dimensions and scale must be at least 1, and rounds must not be negative"
            )


class Clustering(NamedTuple):
    """The centroids in integer units and, for each, how many vectors are nearest to it and their summed distance."""

    settings: ClusterSettings
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]


class SortedCentroidIndex:
    """The centroids, sorted by each of their dimensions."""

    def __init__(self, centroids: list[list[int]]):
        self._centroids = _to_overflow_safe_ints(np.array(centroids, object))
        self._numbers = np.argsort(self._centroids.T, axis=1, kind="stable")
        self._values = np.take_along_axis(self._centroids.T, self._numbers, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the lowest on a tie; its squared distance; and how many centroids it met."""
        pieces = chunk_slices(
            len(vectors), 1 + _CELLS_PER_CHUNK // max(self._centroids.shape)
        )
        return tuple(
            map(
                np.concatenate,
                zip(*(self._walk(vectors[piece]) for piece in pieces), strict=True),
            )
        )

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_centroids, n_dimensions = self._centroids.shape
        vectors = vectors.astype(np.result_type(vectors, self._centroids))
        too_far = 1 + int(np.abs(vectors).max()) + int(np.abs(self._centroids).max())
        distances = np.full(
            (len(vectors), n_centroids), n_dimensions * too_far**2, vectors.dtype
        )
        is_met, walking = np.zeros(distances.shape, bool), np.arange(len(vectors))

        # All lists in a row, each between two ends that are further from every vector than any centroid is.
        ends = np.full((n_dimensions, 1), 2 * too_far, vectors.dtype)
        values = np.hstack([-ends, self._values, ends])
        numbers = np.pad(self._numbers, [(0, 0), (1, 1)])
        above = np.column_stack(list(map(np.searchsorted, values, vectors.T)))
        above += np.arange(0, values.size, n_centroids + 2)
        below = above - 1
        while len(walking):
            gap_up, gap_down = values.take(above) - vectors[walking], vectors[
                walking
            ] - values.take(below)
            threshold = (np.minimum(gap_up, gap_down) ** 2).sum(axis=1)
            goes_on = (threshold <= distances[walking].min(axis=1)) & ~is_met[
                walking
            ].all(axis=1)
            walking, above, below, steps_up = (
                array[goes_on] for array in (walking, above, below, gap_up < gap_down)
            )

            reached = np.zeros((len(walking), n_centroids), bool)
            np.put_along_axis(
                reached, numbers.take(np.where(steps_up, above, below)), True, axis=1
            )
            places, centroids = np.nonzero(reached & ~is_met[walking])
            rows = walking[places]
            distances[rows, centroids] = (
                (vectors[rows] - self._centroids[centroids]) ** 2
            ).sum(axis=1)
            is_met[rows, centroids] = True
            above, below = above + steps_up, below - ~steps_up
        return distances.argmin(axis=1), distances.min(axis=1), is_met.sum(axis=1)


def fit_clusters(
    rows: DataFrame,
    settings: ClusterSettings = ClusterSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Run the rounds: assign every vector, then move each centroid to the floor of its vectors' mean.

    The first centroids are the vectors with the least SHA-256 of ``<seed>:<id>``. Null ids come last, and equal ids go
    by their vectors. With fewer vectors than clusters there are as many clusters as vectors, and none for no rows. An
    empty cluster keeps its centroid. Repeated rows all count, and rows that ``usable_vectors`` leaves out never do.
    """
    distribute_package(rows.sparkSession)
    draw = sha2(
        concat(lit(f"{settings.seed}:"), col(id_column).cast("string")), 256
    ).alias("draw")
    vector = col(vector_column).cast("array<double>").alias("vector")
    usable = filter_valid_vectors(rows, settings, vector_column).select(draw, vector)
    first = usable.orderBy(asc_nulls_last("draw"), "vector").take(settings.n_clusters)
    if not first:
        return Clustering(settings, [], [], [])
    centroids = _quantize(np.array([row.vector for row in first]), settings).tolist()

    packed = (
        usable.select("vector").mapInArrow(_pack_vector_batches, "matrix binary").rdd
    )
    blocks = packed.map(
        lambda row: _quantize(
            np.frombuffer(row.matrix).reshape(-1, settings.dimensions), settings
        )
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for remaining in reversed(range(settings.rounds + 1)):
            sizes, inertias, sums = tree_reduce(
                blocks.map(partial(_compute_cluster_totals, centroids=centroids))
            )
            moved = [
                (total // size).tolist() if size else old
                for old, size, total in zip(centroids, sizes, sums)
            ]
            if not remaining or moved == centroids:
                return Clustering(
                    settings, centroids, sizes.tolist(), inertias.tolist()
                )
            centroids = moved
    finally:
        blocks.unpersist()


def assign_clusters(
    rows: DataFrame, clustering: Clustering, *, vector_column: str = "embedding"
) -> DataFrame:
    """The usable rows with their ``cluster`` and squared ``distance``, which replace columns of those names.

    The rows need not be those that were clustered. A distance that is too large for a long is null, though its cluster
    is still the nearest. Without centroids there are no rows.
    """
    distribute_package(rows.sparkSession)
    settings, centroids, _, _ = clustering

    @arrow_udf("cluster int, distance long")
    def nearest(vectors: pa.Array) -> pa.Array:
        clusters, distances, _ = SortedCentroidIndex(centroids).nearest(
            _quantize(as_matrix(vectors), settings)
        )
        in_range = pa.array(
            np.minimum(distances, _MAX_LONG).astype(np.int64),
            mask=distances > _MAX_LONG,
        )
        return pa.StructArray.from_arrays(
            [clusters.astype(np.int32), in_range], ["cluster", "distance"]
        )

    found = unique_column_name(rows, "nearest")
    usable = filter_valid_vectors(rows, settings, vector_column).where(
        lit(bool(centroids))
    )
    assigned = usable.withColumn(
        found, nearest(col(vector_column).cast("array<double>"))
    )
    return assigned.withColumns(
        {name: col(found)[name] for name in ("cluster", "distance")}
    ).drop(found)


def filter_valid_vectors(
    rows: DataFrame, settings: ClusterSettings, vector_column: str = "embedding"
) -> DataFrame:
    """The rows whose vector has the right length, and no component that is null or, once scaled, not finite."""
    vector = col(vector_column).cast("array<double>")
    # NaN counts as larger than any number, and so shows in the maximum.
    largest = greatest(array_max(vector), -array_min(vector))
    has_no_null = array_contains(vector, float("nan")).isNotNull()
    return rows.where(
        (F.size(vector) == settings.dimensions)
        & has_no_null
        & (largest * settings.scale < float("inf"))
    )


def _quantize(vectors: np.ndarray, settings: ClusterSettings) -> np.ndarray:
    return _to_overflow_safe_ints(np.floor(vectors * settings.scale))


def _to_overflow_safe_ints(whole_numbers: np.ndarray) -> np.ndarray:
    """64-bit integers if no sum of squares in a walk can overflow them, and else Python's unbounded ones."""
    if (
        whole_numbers.shape[1] * (8 * int(np.abs(whole_numbers).max()) + 8) ** 2
        <= _MAX_LONG
    ):
        return whole_numbers.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(whole_numbers)


def _pack_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch({"matrix": [as_matrix(batch["vector"]).tobytes()]})


def _compute_cluster_totals(
    vectors: np.ndarray, centroids: list[list[int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per cluster, a block's vectors, their distances and their components, summed as unbounded integers."""
    expect_short_tasks()
    clusters, distances, _ = SortedCentroidIndex(centroids).nearest(vectors)
    inertias = np.zeros(len(centroids), object)
    sums = np.zeros(np.shape(centroids), object)
    for cluster in np.unique(clusters):
        is_own = clusters == cluster
        inertias[cluster], sums[cluster] = (
            sum(distances[is_own].tolist()),
            vectors[is_own].sum(axis=0).tolist(),
        )
    return (
        np.bincount(clusters, minlength=len(centroids)).astype(object),
        inertias,
        sums,
    )
