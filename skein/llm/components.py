"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours over to its smallest one, then does the same with its smaller
    neighbours.  Both are an aggregation and an equi-join, so a node with very
    many links is spread over tasks, and long chains shrink quickly.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        edges = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
        handed = edges.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(handed.unionByName(lowest.withColumnRenamed("least", "low")).where("high <> low").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
