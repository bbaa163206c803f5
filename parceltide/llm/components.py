"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.llm.frames import settled
from parceltide.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Roots have no row of their own. Each step is an aggregation and a lookup join, so the edges of
    a high-degree node are never collected in a single task.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = settled(edges.distinct())
    while not _is_star_forest(edges):
        edges = settled(_small_stars(_large_stars(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root points to another node."""
    roles = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_node)")
    return (
        roles.groupBy("id")
        .agg(F.expr("sum(is_node) + max(1 - is_node) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: connect each node's larger neighbours to the smallest id in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup(edges, _min_neighbours(edges), ["node"], "inner")
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
