"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the length of the longest chain, the edge count never grows, and no step collects a node's neighbours in one task.
"""

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.sources.scratch import materialize


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` in ``edges`` with its ``root``, the smallest node in its component."""
    oriented_edges = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    oriented_edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _large_star(materialize_unless_small(_small_star(oriented_edges)))
        )
    return oriented_edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "low"), ["low"], spread_by="high"
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return materialize_unless_small(
        edges.groupBy("high").agg(*aliased_columns(smallest="min(low)"))
    ).withColumnRenamed("high", node_col)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(links="count(*)", points="bool_or(points)")
    )
    return degrees.filter("points AND links > 1").isEmpty()
