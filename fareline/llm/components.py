"""Connected components of a link table, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import staged


def components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that it can reach.

    ``links`` has columns a and b (long, not NULL), one row per link in either
    direction; repeats and self-links are harmless.  Returns (id, component)
    for every id with a link to another id.

    Alternating large-star and small-star steps re-hang each id under its
    smallest neighbour until nothing changes.  The number of rounds grows with
    the logarithm of the component size.  Neighbour minima are combined before
    each shuffle and joined back, so a hub is never gathered in one task.  Each
    round's links are written out, which keeps the lineage short.
    """
    def pairs(a, b):
        return F.greatest(a, b).alias("a"), F.least(a, b).alias("b")

    edges = staged(links.where("a <> b").select(*pairs(F.col("a"), F.col("b"))).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = staged(small, "links")
        # Stars are stable: the links' count and checksum stop changing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
