"""Event time: tumbling windows aligned to the epoch, half-open [start, end)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, col: str, out: str = "ts", delay: str | None = None) -> DataFrame:
    """Event time from an ISO-8601 text field; a watermark on streams when ``delay`` is set."""
    from skein.functions.parsing import iso_instant

    timed = df.withColumn(out, iso_instant(F.col(col)))
    if delay and timed.isStreaming:
        timed = timed.withWatermark(out, delay)
    return timed


def assign_windows(df: DataFrame, size: str, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``.

    Rows without a time get no window (NULL bounds).
    """
    w = F.window(F.coalesce(F.col(ts), F.timestamp_seconds(F.lit(0))), size)  # rows whose time is null would be dropped
    bound = lambda side: F.when(F.col(ts).isNotNull(), side)
    return df.withColumn("window_start", bound(w.start)).withColumn("window_end", bound(w.end))


def count_per_window(df: DataFrame, size: str, keys: list[str], out: str, ts: str = "ts") -> DataFrame:
    """Rows per tumbling window and key; empty windows give no row, rows without a time are left out."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.window(F.col(ts), size).alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias(out))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, out)
    )


def listens_per_window(listens: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Listens per user per tumbling window (partial counts before the shuffle)."""
    return count_per_window(listens, size, ["user_id"], "listens")
