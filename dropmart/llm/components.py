"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.llm.staging import stage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link to another.

    Alternates two steps until nothing changes: each node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones. Long chains shrink by half each time, and a node
    with many links is only ever summed up, never gathered. Links with a null end are left out.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a) != F.col(b)).alias("two")).filter("two").select("u", "v")
    edges = stage(edges.distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        edges = stage(larger, "links")
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        smaller = edges.join(least, "u").filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stage(smaller.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select(F.col("v").alias("node"), "v").distinct())
        state = now
