"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves long chains and
never increases the edge count. Each step is a partial aggregate and a join, so no task holds a whole neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum ``node_col`` value reachable through the undirected ``edges`` (``a``, ``b``)."""
    star_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    star_edges = materialize_as_table(star_edges.distinct())
    while not _is_star_forest(star_edges):
        star_edges = materialize_as_table(_small_star(_large_star(star_edges)))
    roots = star_edges.selectExpr(f"high AS {node_col}", "low AS component")
    return nodes.join(roots, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge.

    This costs one shuffle, whereas running an extra no-op iteration would cost several.
    """
    endpoints = edges.selectExpr("stack(2, high, TRUE, low, FALSE) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS moves"))
        .filter("moves")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges_with_min = lookup(edges, _get_min_neighbours(edges), ["high"])
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
