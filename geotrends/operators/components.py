"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``); root is the smallest node.

    Alternates large-star and small-star steps: each ties a node's neighbours to its smallest
    neighbour, so chains shorten by half or better and the number of links never grows. Every
    step is a checkpointed table, so a lost executor repeats one step at most. Links from a
    node to itself and repeated links are fine; no links give no rows.
    """
    shared_dir(links.sparkSession)
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(links)
    while before != now:
        links = _stored(_small_star(_large_star(links)))
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _stored(links: DataFrame) -> DataFrame:
    return links.checkpoint()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest one in its neighbourhood."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them; links have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.union(least.select("a", F.col("least").alias("b"))).distinct()
