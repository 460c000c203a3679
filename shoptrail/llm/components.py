"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import checkpointed


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours; sums up before the shuffle."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one type. Nodes are hung below
    their smallest neighbour by turns, first the larger neighbours, then the
    smaller ones, until every link points to a root. Each turn is a sum and a
    join by node, so a node with very many links is never gathered in one place.
    Returns ``node`` and ``root``.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = _both_ways(links)
        larger = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = _least_neighbour(larger)
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(smaller.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
