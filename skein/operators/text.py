"""Text corpus: words, counts, filters, synthetic line times and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import full_match, is_blank, words
from skein.operators.common import top_per_group
from skein.operators.windows import assign_windows

#: Default word filter of the debugging word count.
DEFAULT_WORD_FILTER = "Flourish|stomach"


def extract_words(lines: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence with its 1-based position ``pos`` in the line."""
    return lines.select(*(keep or []), F.posexplode(words(col)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Exact, case-sensitive occurrences per word."""
    return (
        lines.select(F.explode(words(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def count_empty_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: lines holding only characters U+0000..U+0020."""
    return lines.agg(F.count_if(is_blank(col)).alias("empty_lines"))


def filter_words(counts: DataFrame, pattern: str = DEFAULT_WORD_FILTER) -> DataFrame:
    """Word counts whose word matches ``pattern`` in full."""
    return counts.where(full_match("word", pattern))


def count_filter_matches(counts: DataFrame, pattern: str = DEFAULT_WORD_FILTER) -> DataFrame:
    """One row: distinct words that match ``pattern`` in full and that do not."""
    m = full_match("word", pattern)
    return counts.agg(F.count_if(m).alias("matched"), F.count_if(~m).alias("unmatched"))


def render_counts(counts: DataFrame, word: str = "word", count: str = "occurrences") -> DataFrame:
    """``(word, count)`` text lines."""
    return counts.select(F.format_string("(%s, %d)", F.col(word), F.col(count)).alias("line"))


def synthetic_time(
    key_cols: list[str],
    min_ts: str,
    max_ts: str,
    seed: int = 0,
):
    """Whole-second time in ``[min_ts, max_ts)`` drawn from a seeded 64-bit
    hash of the key columns; equal keys always get equal times."""
    lo = F.unix_seconds(F.to_timestamp(F.lit(min_ts)))
    hi = F.unix_seconds(F.to_timestamp(F.lit(max_ts)))
    span = hi - lo
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), span)
    guarded = F.when(span > 0, lo + draw).otherwise(F.raise_error(F.lit("min_ts must be before max_ts")))
    return F.timestamp_seconds(guarded)


def with_synthetic_time(
    lines: DataFrame,
    key_cols: list[str],
    min_ts: str = "2020-01-01T00:00:00Z",
    max_ts: str = "2020-01-01T01:00:00Z",
    seed: int = 0,
) -> DataFrame:
    """Add ``ts`` from :func:`synthetic_time`."""
    return lines.withColumn("ts", synthetic_time(key_cols, min_ts, max_ts, seed))


def windowed_word_count(timed_lines: DataFrame, size: str = "1 minute", col: str = "value") -> DataFrame:
    """Word occurrences per tumbling window of the line time ``ts``."""
    exploded = timed_lines.select("ts", F.explode(words(col)).alias("word"))
    return (
        exploded.groupBy(F.window("ts", size).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "occurrences")
    )


def top_words_per_file(lines: DataFrame, k: int = 10, col: str = "value") -> DataFrame:
    """The ``k`` most frequent words per file, ties to the first word."""
    counts = (
        lines.select("file_name", F.explode(words(col)).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_per_group(counts, ["file_name"], [F.desc("occurrences"), F.asc("word")], k)
    return ranked.select("file_name", F.col("rank").cast("int").alias("rank"), "word", "occurrences")


__all__ = [
    "assign_windows",
    "count_empty_lines",
    "count_filter_matches",
    "extract_words",
    "filter_words",
    "render_counts",
    "top_words_per_file",
    "windowed_word_count",
    "with_synthetic_time",
    "word_count",
]
