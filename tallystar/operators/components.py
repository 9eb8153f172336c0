"""Compute connected components by alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in the path length, the edge count never grows, and no node's adjacency list is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from tallystar.operators.joins import lookup_join
from tallystar.runtime import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column undirected edge list, where ``root`` is the component's smallest node.

    Root nodes and nodes with only self-loops are omitted.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = stage(edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    joined = lookup_join(
        edges, _find_min_neighbour(edges).toDF("low", "lowest"), ["low"]
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbour(edges), ["high"], "inner")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_lower) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
