"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    Every round hangs each node's neighbours under the smallest of them, first
    for larger and then for smaller neighbours, until only stars are left; the
    number of rounds grows with the logarithm of the longest path. A node with
    very many links is only ever a minimum (combined before the shuffle) and the
    long side of a join, which Spark can split. Rounds are checkpointed in the
    shared folder, so a lost executor costs one round at most. Self-links and
    links with a null end are ignored; nodes without links don't appear.
    """
    checkpoint_dir(links.sparkSession)
    x, y = F.col(a), F.col(b)
    edges = links.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")) \
        .distinct().checkpoint()
    while not _are_stars(edges):
        edges = _contract(edges).checkpoint()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    """(u, v) and (v, u) for each edge."""
    return edges.select(F.explode(F.array(
        F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
        F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))).alias("e")).select("e.*")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node with a smaller neighbour has no other neighbour; ``edges`` are distinct."""
    return _both_ways(edges).groupBy("u").agg(F.min("v").alias("least"), F.count("v").alias("links")) \
        .where("least < u AND links > 1").count() == 0


def _contract(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    lowest = both.groupBy("u").agg(F.min("v").alias("m")) \
        .select("u", F.least("u", "m").alias("m"))
    larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("hi"),
                                                          F.col("m").alias("lo")).distinct()
    root = larger.groupBy("hi").agg(F.min("lo").alias("m"))
    return larger.join(root, "hi").select(F.explode(F.array(
        F.struct("hi", F.col("m").alias("lo")),
        F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")) \
        .select("e.*").where("hi != lo").distinct()
