"""Stationary rank of a weighted directed graph (PageRank with teleport),
computed by power iteration over DataFrames.

Each iteration is one join of the edge list with the current ranks and one
aggregation by target; the only values brought to the driver are two sums
per iteration (the change and the mass on nodes without out-edges).  The
ranks of every iteration are checkpointed to the shared checkpoint folder:
the new ranks depend on the old ones twice (through the edges and directly),
so without cutting lineage the plan would double each iteration, and a lost
executor recovers from the last checkpoint instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.common import DEFAULT_BROADCAST_BYTES, estimated_bytes
from skein.session import shared_dir


def stationary_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_iterations: int = 300,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Rank of every node: the fixed point of
    ``r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/W(a) + dangling/N)``.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``, ``weight``
    with positive weights.  Iterates until the L1 change is below
    ``tolerance``, and fails if ``max_iterations`` do not get there; ranks are
    positive and sum to 1.

    The ranks are one row per node; when their measured size allows they
    are broadcast into the join with the edges, so the edge list is never
    shuffled.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    state = (
        nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    small = max_broadcast_bytes is not None and estimated_bytes(state) <= max_broadcast_bytes
    base = (1.0 - damping) / n
    for _ in range(max_iterations):
        ranks = state.select(F.col("node").alias("src"), "rank")
        inflow = (
            links.join(F.broadcast(ranks) if small else ranks, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling_mass / n))
        updated = state.join(inflow, "node", "left").select(
            "node", "dangling", new_rank.alias("rank"), F.col("rank").alias("old")
        )
        updated = updated.checkpoint()
        change, dangling_mass = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))),
        ).first()
        dangling_mass = dangling_mass or 0.0
        state = updated.drop("old")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change:.3g} after {max_iterations} iterations")
    return state.select("node", "rank")
