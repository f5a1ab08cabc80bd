"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored, unbounded


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``links`` (``a, b``): the smallest id
    that can be reached.

    Each round hangs the larger neighbours of a node, then its smaller ones, on
    the smallest of them. The rounds needed grow with the logarithm of the
    longest path. Every round is written, so that lineage stays short, and only
    counts reach the driver.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("low"))

    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = smallest(both).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(unbounded(low), "u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = stored(large, "links")
        low = smallest(large)
        edges = (large.join(unbounded(low), "u").where("v <> low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        edges = stored(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        state = now
