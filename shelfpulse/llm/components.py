"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.skew import HotKeys
from shelfpulse.sources.scratch import Stage, staged


def connected_components(input_edges: DataFrame, stage: Stage = staged) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must have two columns. No step increases the edge count, neighbours are only
    aggregated to their minimum, and the edges of high-degree nodes are salted across tasks.
    ``stage`` materializes each iteration, so losing an executor recomputes only one iteration.
    """
    src, dst = input_edges.columns
    edges = input_edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        hot_roots, hot_nodes = HotKeys.find_each(root=edges, node=edges)
        edges = stage(_small_star(_large_star(edges, hot_roots), hot_nodes))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    return hot_keys.attach(edges, _min_neighbours(edges, "root"), "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        hot_keys.attach(edges, _min_neighbours(edges, "node"))
        .select(new_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("links") > 1) & (F.col("side") == 0)).isEmpty()
