"""Estimates with bounded error from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna
quantile summary (``percentile_approx``) are built per partition and merged,
so no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation for distinct-count sketches.
DISTINCT_RSD = 0.01

#: Binary logarithm of the size of each group's distinct-count sketch.
GROUP_SKETCH = 14

#: Quantile summary accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_per_group(df: DataFrame, group: list[str], col: str, out: str, log_size: int = GROUP_SKETCH) -> DataFrame:
    """Estimated distinct values of ``col`` per group.

    These sketches start as lists of hashes, so small groups are small and exact.
    """
    sketch = F.hll_sketch_agg(col, F.lit(log_size))
    return df.groupBy(*group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_distinct(df: DataFrame, col: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: the estimated number of distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles_per_group(
    df: DataFrame,
    group: list[str],
    col: str,
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and estimated quantiles (values of ``col``) per group."""
    qs = list(quantiles.values())
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(col, qs, accuracy).alias("_q"),
    )
    return agg.select(
        *group, "rows", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)]
    )


def heavy_hitters(df: DataFrame, col: str, share: float, out: str) -> DataFrame:
    """Values making up at least ``share`` of all rows, with their counts.

    Counts are exact (partial aggregation per partition, then merged), so
    every value at or above the share is reported and none below it.  The
    total is a single scalar aggregate.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(col, F.col("n").cast("double").alias(out))
