import hashlib
import math

import numpy as np
import pytest

from plumecast.llm import jobs
from plumecast.llm.clustering import (
    SortedCentroidIndex,
    ClusterSettings,
    fit_clusters,
    assign_clusters,
)
from tests.llm.corpus import get_physical_plan, read_sample_rows, write_tables
from tests.support import table, collect_sorted_tuples


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clustering(rows: list[tuple]) -> list[tuple]:
    """Run brute-force k-means, comparing every vector with every centroid using exact Python integers."""
    valid_rows = [
        row
        for row in rows
        if len(row[1] or ()) == 64 and np.isfinite(np.array(row[1], float)).all()
    ]
    ids = [vec_id for vec_id, _ in valid_rows]
    vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector in valid_rows], object
    )
    sample_order = sorted(
        range(len(ids)),
        key=lambda i: (ids[i] is None, sha256(f"3:{ids[i]}"), valid_rows[i][1]),
    )
    centroids = vectors[sample_order[:8]]
    for remaining in reversed(range(11)):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        clusters, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        for cluster in set(clusters) if remaining else ():
            centroids[cluster] = vectors[clusters == cluster].sum(axis=0) // int(
                (clusters == cluster).sum()
            )
    metrics = [
        (distance, min_distances[clusters == cluster_id].sum(), min_distances.sum())
        for cluster_id, distance in zip(clusters, min_distances, strict=True)
    ]
    return [
        (
            vec_id,
            cluster_id,
            *(n if n < 2**63 else None for n in row_metrics),
            sha256(",".join(map(str, centroids[cluster_id]))),
        )
        for vec_id, cluster_id, row_metrics in zip(
            ids, clusters.tolist(), metrics, strict=True
        )
    ]


EDGE_CASE_VECTORS = [
    None,
    [],
    [0.5] * 63,
    [0.5] * 65,
    *([0.5] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
]
CASES = {
    "odd, repeated and tied": [
        *enumerate(
            [
                *EDGE_CASE_VECTORS,
                [0.0] * 64,
                [-0.0] * 64,
                [-(2.0**-40)] * 64,
                *[[0.25] * 64] * 200,
            ],
            start=-300,
        ),
        *[(-1, [0.125] * 64)] * 2,
        (None, [1.0] * 64),
    ],
    "beyond longs": [(-1, [2.0**127] * 64), (-2, [-(2.0**17)] * 64)],
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_brute_force(spark, small_dir, tmp_path, case):
    rows = read_sample_rows(small_dir, "embeddings")[:250] + CASES[case]
    result_df = jobs.vector_clusters(spark, write_tables(tmp_path, embeddings=rows))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted(collect_sorted_tuples(result_df), key=str) == sorted(
        reference_clustering(rows), key=str
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_empty_clusters_and_inputs_without_valid_vectors(spark, tmp_path):
    rows = [(n, [0.5] * 64) for n in range(3)]
    result_df = jobs.vector_clusters(
        spark, write_tables(tmp_path / "few", embeddings=rows)
    )
    assert collect_sorted_tuples(result_df) == reference_clustering(rows)
    for name, invalid_rows in {
        "empty": [],
        "odd": list(enumerate(EDGE_CASE_VECTORS)),
    }.items():
        assert (
            jobs.vector_clusters(
                spark, write_tables(tmp_path / name, embeddings=invalid_rows)
            ).collect()
            == []
        )


def test_assigns_unseen_rows_and_preserves_their_columns(spark):
    train_df = table(
        spark,
        "id int, at array<float>",
        *((n, [float(n % 2 * 10 + n)]) for n in range(4)),
    )
    clustering = fit_clusters(
        train_df, ClusterSettings(2, 5, 1, 1), id_column="id", vector_column="at"
    )
    assert sorted(zip(*clustering[1:], strict=True)) == [([1], 2, 2), ([12], 2, 2)]
    unseen_df = table(
        spark,
        "at array<float>, cluster string, _nearest string",
        ([9.5], "old", "extra"),
    )
    assigned_df = assign_clusters(unseen_df, clustering, vector_column="at")
    assert collect_sorted_tuples(assigned_df) == [
        ([9.5], clustering.centroids.index([12]), "extra", 9)
    ]


@pytest.mark.parametrize(("dimensions", "span"), [(1, 30), (2, 4), (3, 1000), (16, 2)])
def test_nearest_centroid_search_breaks_ties_by_lowest_index_and_stops_early(
    dimensions, span
):
    centroids, vectors = (
        np.random.default_rng(n).integers(-span, span, (n, dimensions))
        for n in (200, 1000)
    )
    clusters, distances, n_visited = SortedCentroidIndex(centroids.tolist()).nearest(
        vectors
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_array_equal(
        [clusters, distances],
        [squared_distances.argmin(axis=1), squared_distances.min(axis=1)],
    )
    assert dimensions > 3 or n_visited.mean() < 60
