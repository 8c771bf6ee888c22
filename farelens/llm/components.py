"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.runtime import land


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected to, for every node of ``links`` (a, b).

    Each round ties every neighbour of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until each component is a
    star around its smallest node.  A node with very many links is reduced
    before it is shuffled, and each round is written to the shared folder.
    """
    edges = land(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        tied = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = land(tied.unionByName(least.select("a", F.col("root").alias("b"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
