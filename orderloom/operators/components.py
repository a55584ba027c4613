"""Skew-tolerant connected components for graphs with a giant component or very high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import with_group_aggregates
from orderloom.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never increases, and a path of length n takes about log2(n) iterations.
    Both steps are salted because a large component converges to a star whose root is a hot key.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    with_min_neighbour = with_group_aggregates(
        symmetric_edges, ["node"], ["neighbour"], lowest=F.min("neighbour")
    )
    larger_neighbours = with_min_neighbour.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select(
        F.col("neighbour").alias("high"), F.least("lowest", "node").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbour = with_group_aggregates(
        edges, ["high"], ["low"], lowest=F.min("low")
    )
    return with_min_neighbour.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
