"""Connected components of a graph given as a table of links.

Each round hangs every node's larger neighbours on its smallest neighbour,
then its smaller ones, until every component is a star around its smallest
node. The number of rounds grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written


def _lowest(links: DataFrame) -> DataFrame:
    # Written by itself, so that the join after it can split a node that has very many links.
    return written(links.groupBy("a").agg(F.min("b").alias("low")))


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and its ``component`` (the component's smallest node), for all nodes but the smallest ones.

    Links may repeat, run either way or join a node with itself; links with a
    null end are ignored.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull().alias("_x"),
                         F.col(b).isNotNull().alias("_y")) \
        .where(F.col("_x") & F.col("_y") & (F.col("a") != F.col("b"))).select("a", "b").distinct()
    links, before = written(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        large = written(large)
        small = large.join(_lowest(large), "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")) \
            .select("x.*").where(F.col("a") != F.col("b")).distinct()
        links = written(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
