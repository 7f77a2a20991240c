"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation with a map-side combine followed by a join, so no task collects a node's adjacency
list. The edge count never grows, and the number of steps grows with the logarithm of the largest component's size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.session import materialize

# Maximum number of rows (integer pairs) per task or broadcast.
MAX_ROWS_PER_BATCH = 1_000_000


def connected_components(
    pairs: DataFrame, max_rows_per_batch: int = MAX_ROWS_PER_BATCH
) -> DataFrame:
    """Return (node, root) for each non-root node in ``pairs`` (a, b). A component's root is its smallest node.

    Edges are undirected and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    oriented = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(oriented.distinct())
    n_edges = edges.count()
    n_partitions = max(
        math.ceil(n_edges / max_rows_per_batch),
        edges.sparkSession.sparkContext.defaultParallelism,
    )

    def with_min_neighbour(graph: DataFrame, endpoint: str) -> DataFrame:
        """Add the minimum neighbour of each edge's ``endpoint``, or null if it has no smaller neighbour."""
        min_by_node = graph.groupBy(F.col("node").alias(endpoint)).agg(
            F.min("root").alias("least")
        )
        lookup = (
            F.broadcast(min_by_node)
            if n_edges <= max_rows_per_batch
            else materialize(min_by_node).hint("merge")
        )
        return graph.join(lookup, endpoint, "left")

    edges = edges.coalesce(n_partitions)
    while not _is_star_forest(edges):
        large_star = materialize(
            with_min_neighbour(edges, "root").select(
                "node", F.coalesce("least", "root").alias("root")
            )
        )
        small_star = with_min_neighbour(large_star, "node").selectExpr(
            "IF(root = least, node, root) AS node", "least AS root"
        )
        edges = materialize(small_star.distinct().coalesce(n_partitions))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (is_larger, id)")
    degrees = endpoints.groupBy("id").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.filter("is_larger = 1 AND degree > 1").count() == 0
