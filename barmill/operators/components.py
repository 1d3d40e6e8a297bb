"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from barmill.operators.skew import with_group_extreme
from barmill.session import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = with_group_extreme(
        _symmetrize_edges(edges), ["node"], F.min, "neighbour", "lowest"
    )
    return (
        adjacency_df.filter("neighbour > node")
        .selectExpr("neighbour AS child", "least(node, lowest) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency_df = with_group_extreme(edges, ["child"], F.min, "parent", "lowest")
    return adjacency_df.selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node with a parent has any other edge."""
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("neighbour").alias("lowest"))
    )
    return degrees_df.filter("lowest < node AND links > 1").isEmpty()


def component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the minimum node of its connected component.

    The number of iterations is logarithmic in the length of the longest path, and is not capped.
    """
    oriented_df = df.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(oriented_df.filter("child != parent").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("child AS node", "parent AS root")
