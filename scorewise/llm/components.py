"""Connected components of a graph given as links, by alternating star operations on saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm.common import saved


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Joins each `u` with the smallest of itself and its neighbours `v`."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """For links `a, b` (longs) between different nodes: each node that has links, with the smallest node it reaches as `component`.

    Each pass links neighbours to the smallest node around, first larger neighbours, then smaller ones, until only stars
    are left. Tables are saved at every step, so hot nodes can be split by adaptive joins and lost executors cost one step.
    """
    edges, before = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        both = saved(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), "neighbours")
        large = saved(_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large-star")
        small = _to_smallest(large)
        edges = saved(small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
                      .where("u <> v").distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
