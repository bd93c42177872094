"""Connected components of a graph held in a table, by alternating star contractions.

Every step points each node's neighbours at the smallest node near it, so chains
shorten by half and a component ends as one star.  Each step is two grouped
minima and joins; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the smaller) neighbours ``v`` of every ``u`` at the least node around ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = edges.join(least, "u")
    if larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return joined.select("v", "m").union(least.select("u", "m")).toDF("u", "v").where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's least node) for every node of ``edges`` (columns ``u``, ``v``) but the roots."""
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        edges = stored(_star(_star(both, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
