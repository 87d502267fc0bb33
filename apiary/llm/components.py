"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) for each node of ``edges`` (``a``, ``b``); the root is the
    smallest node reachable.

    Alternates the two star operations of Kiveris et al. (2014): every node hands its larger,
    then its smaller neighbours to the smallest node it knows.  The number of passes grows
    with the logarithm of the longest chain.  Minima are aggregated before they are joined
    back, so a node with very many neighbours is neither collected nor sorted in one task.
    Every pass is written to the shared checkpoint folder.
    """
    now, before = saved(_oriented(edges), "components"), None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        now = saved(_small_star(_large_star(now)), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _oriented(moved.union(least))
