"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and each pass halves a path instead of shortening it by one edge. Each step
is a ``min`` aggregate and a many-to-one join, so the neighbours of a high-degree node are never
collected in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize


def clusters_by_shared_value(
    df: DataFrame, node_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Cluster nodes that share the same ``match_cols`` values, directly or transitively.

    Returns ``node_col`` and ``cluster``, the smallest node in its cluster, for every node other
    than that smallest one. ``node_col`` may be of any orderable type, including structs.
    """
    hubs = df.groupBy(*match_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("high")
    )
    hubs = hubs.filter(col("low") != col("high")).drop("high")
    edges = lookup(df, hubs, match_cols, "inner").select(
        col(node_col).alias("high"), "low"
    )
    stars = collapse_to_stars(edges.filter(col("high") != col("low")).distinct())
    return stars.select(col("high").alias(node_col), col("low").alias("cluster"))


def collapse_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire distinct edges ``high > low`` until each points to its component's smallest node."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy(col("high").alias("via")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup(edges.withColumnRenamed("low", "via"), min_neighbours, "via")
    return joined.select("high", coalesce("lowest", "via").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, min_neighbours, "high", "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
