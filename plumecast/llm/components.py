"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from plumecast.llm.frames import materialize


def connected_components(
    input_edges: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``(node, component)`` rows, where ``component`` is the smallest connected node. That node itself is omitted.

    ``input_edges`` has two integer columns and is scanned several times. To update a previous result incrementally,
    pass it as ``labels`` along with the edges between its components.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees, which at least halves
    the node count every two iterations. Neighbours are only combined in a ``min`` aggregation and in joins that Spark
    can split, so skew from high-degree nodes is safe.
    """
    edges = _normalize_edges(input_edges)
    while not edges.isEmpty():
        roots = _resolve_roots(
            materialize(
                edges.groupBy(col("high").alias("node")).agg(
                    F.min("low").alias("component")
                ),
                edges,
            )
        )
        labels = (
            roots
            if labels is None
            else materialize(with_component(labels, "component", roots).union(roots))
        )
        contracted = with_component(
            with_component(edges, "high", roots, "high"), "low", roots, "low"
        )
        edges = materialize(_normalize_edges(contracted), edges)
    return edges.toDF("node", "component").limit(0) if labels is None else labels


def with_component(
    df: DataFrame, node_column: str, labels: DataFrame, output_column: str = "component"
) -> DataFrame:
    """Set ``output_column`` to the component of each row's node. Unlabelled nodes default to their own id."""
    joined_df = df.join(
        labels.toDF("_node", "_label"), col(node_column) == col("_node"), "left"
    )
    return joined_df.withColumn(output_column, coalesce("_label", node_column)).drop(
        "_node", "_label"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    return endpoints.where(col("low") < col("high"))


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its root by pointer jumping, which doubles the distance covered per iteration."""
    while True:
        ancestors = materialize(
            with_component(parents, "component", parents, "ancestor"), parents
        )
        if ancestors.where(col("ancestor") != col("component")).isEmpty():
            return parents
        parents = ancestors.select("node", col("ancestor").alias("component"))
