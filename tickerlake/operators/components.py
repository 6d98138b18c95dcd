"""Distributed union-find over a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.lineage import cut_lineage


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = cut_lineage,
                         drop: Callable[[DataFrame], None] = lambda table: None) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type, in any order and with
    repeats; links of a node to itself and links with a null are ignored.
    Returns (node, component) for every node with a link to another one.

    ``keep`` stores the table of a round and returns it as read again; ``drop`` is told
    of each one that is no longer needed.

    Alternates large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to the smallest node it knows. Rounds grow with
    the logarithm of the longest chain, the table never grows beyond the given
    links, and a node with very many links is pre-aggregated before its shuffle.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(a.isNotNull() & b.isNotNull() & (F.col("a") != F.col("b"))).distinct())
    pairs = keep(pairs)
    while not _only_stars(pairs):
        after = keep(_small_star(_large_star(pairs)))
        drop(pairs)
        pairs = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    moved = pairs.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).distinct()


def _only_stars(pairs: DataFrame) -> bool:
    """Whether every node either points to exactly one other or is pointed at."""
    ends = pairs.select(F.col("a").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        pairs.select("b", F.lit(0), F.lit(1)))
    inner = ends.groupBy("n").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return inner.where(F.col("out") + F.col("into") > 1).isEmpty()
