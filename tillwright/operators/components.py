"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows
with the logarithm of the longest path, and the edge count never increases. It uses only min aggregations and joins,
so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import join_summary
from tillwright.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, lowest) for each node in a two-column edge list, excluding each component's minimum node."""
    oriented = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS lowest")
    )
    edges = materialize(oriented.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("lowest")).toDF("lowest", "lower_still")
    )
    return join_summary(edges, min_neighbours, ["lowest"]).selectExpr(
        "node", "coalesce(lower_still, lowest) AS lowest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lowest").alias("floor"))
    joined = join_summary(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(lowest = floor, node, lowest) AS node", "floor AS lowest"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that no node with an outgoing edge has any other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, lowest, 0) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
