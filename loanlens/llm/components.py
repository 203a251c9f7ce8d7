"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (a, b: long).

    Alternating star contraction: in one half-round each node links its larger
    neighbours to its smallest, in the other its smaller ones, until only stars
    around the smallest nodes remain. The number of rounds grows with the
    logarithm of the table. Every round is written out, so lost executors cost a
    re-read.
    """

    def contract(links: DataFrame) -> DataFrame:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        down = larger.where("a > b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a")
        return (smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select("a", F.col("least").alias("b"))).distinct())

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    before, now = None, state(links)
    while now != before:
        links = stored(contract(links), "edges")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
