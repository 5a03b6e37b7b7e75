"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never exceeds that
of the input.
"""

from pyspark.sql import DataFrame

from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate
from cylmart.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by(edges, ["high"], lowest="min(low)").toDF(
        "low", "lowest"
    )
    return join_aggregate(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_neighbour = join_aggregate(
        edges, aggregate_by(edges, ["high"], lowest="min(low)"), "high"
    )
    return with_min_neighbour.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is a leaf (a single edge, to a smaller id) or a root (only edges to larger ids)."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, down)")
    return (
        aggregate_by(endpoints, ["node"], down="sum(down)", links="count(*)")
        .filter("down > 0 AND links > 1")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every non-root node in a two-column edge list.

    A component is identified by its root, the node with the smallest id. Roots and isolated nodes are omitted.
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
