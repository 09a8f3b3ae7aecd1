"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node with a link; component is its smallest reachable node.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond") move every link towards the smallest node around it until nothing changes. Each
    step is an aggregation with map-side minima and a join, so a component of any size is spread
    over all tasks. Links with a null end and links of a node with itself are ignored.
    """
    space = Workspace(links.sparkSession)
    edges = space.save(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = _state(edges)
    while before[0]:
        moved = space.save(_small_star(_large_star(edges)), "links")
        after = _state(moved)
        space.drop(edges)
        edges = moved
        if after == before:
            break
        before = after
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the smallest node next to it."""
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
