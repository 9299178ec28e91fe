"""Building blocks shared by several operators.

* :func:`lookup_join` broadcasts a dimension only after measuring it, and
  falls back to a shuffled join (with adaptive skew splitting) beyond that.
* :func:`top_per_group` ranks within groups with ``row_number`` so Spark
  inserts a map-side group limit before the shuffle.
* :func:`previous_in_order` and :func:`last_marked_in_order` give each row
  a value from earlier rows of the same key without putting a whole key in
  one task: rows are ordered inside (key, time bucket) partitions, and only
  one summary row per (key, bucket) crosses bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, BinaryType, ArrayType, StructType, MapType

#: Largest dimension, in estimated bytes, that a join may broadcast.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

#: Width, in seconds, of the time buckets that bound ordered scans per key.
DEFAULT_BUCKET_SECONDS = 3600


def _row_bytes(df: DataFrame) -> Column:
    terms = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, (ArrayType, StructType, MapType)):
            terms.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)) + F.lit(16))
        else:
            terms.append(F.lit(8))
    return sum(terms[1:], terms[0]) if terms else F.lit(0)


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of a DataFrame: one aggregate pass, no rows collected."""
    total = df.agg(F.sum(_row_bytes(df)).alias("b")).first()["b"]
    return int(total or 0)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is small.

    The dimension is measured first; when it exceeds ``max_broadcast_bytes``
    (or that is ``None``) the join is left to a shuffled sort-merge join,
    where adaptive execution splits skewed keys.
    """
    if max_broadcast_bytes is not None and estimated_bytes(dim) <= max_broadcast_bytes:
        dim = F.broadcast(dim)
    return facts.join(dim, on=on, how=how)


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark run a partial group limit before the
    exchange, so a large group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Integer bucket of a timestamp: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def previous_in_order(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` under ``order``.

    ``bucket`` must be non-decreasing in ``order`` (a time bucket of the
    leading order column).  The first row of a bucket takes the last row of
    the nearest earlier bucket of its key, found from per-bucket summaries.
    """
    inner = Window.partitionBy(key, bucket).orderBy(*order)
    ordered = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    last_in_bucket = (
        df.groupBy(key, bucket)
        .agg(F.max(ordered).alias("_last"))
        .withColumn(
            "_carry",
            F.lag(F.col("_last._v")).over(Window.partitionBy(key).orderBy(bucket)),
        )
        .drop("_last")
    )
    return (
        df.withColumn("_prev", F.lag(value).over(inner))
        .withColumn("_first", F.row_number().over(inner) == 1)
        .join(last_in_bucket, [key, bucket], "left")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
        .drop("_prev", "_first", "_carry")
    )


def last_marked_in_order(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    marked: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the latest row at or before this one whose ``marked`` holds.

    Built like :func:`previous_in_order`: a running value inside each
    (key, bucket), completed from the nearest earlier bucket that has a
    marked row.  ``value`` must be non-decreasing in ``order``, and ``order``
    a single column, so rows tied with a marked row see it too.
    """
    inner = Window.partitionBy(key, bucket).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn("_mark", F.when(marked, F.col(value)))
    carried = (
        flagged.groupBy(key, bucket)
        .agg(F.max("_mark").alias("_bucket_mark"))
        .withColumn(
            "_carry",
            F.max("_bucket_mark").over(
                Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_bucket_mark")
    )
    return (
        flagged.withColumn("_run", F.max("_mark").over(inner))
        .join(carried, [key, bucket], "left")
        .withColumn(out, F.coalesce(F.col("_run"), F.col("_carry")))
        .drop("_mark", "_run", "_carry")
    )


def split_outcome(parsed: DataFrame, columns: Sequence[str], reject_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (``reason`` NULL) and rejected rows of a parsed frame."""
    rows = parsed.where(F.col("reason").isNull()).select(*columns)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*reject_columns, "reason")
    return rows, rejects


def derive_once(df: DataFrame, keep: Sequence[str], derived: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``derived`` columns computed once per row.

    The derived values are emitted by a generator (``inline`` of a one-element
    array), so a later filter on them, such as "accepted rows only", stays
    above it.  A plain projection would let the optimizer push that filter
    down and substitute the parse expressions into it, evaluating them again
    and generating very large code.
    """
    fields = [expr.alias(name) for name, expr in derived.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
