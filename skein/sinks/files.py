"""Sinks.

Every writer is one Spark write action; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The action line that precedes every document in a search-index bulk file.
BULK_ACTION = '{"index":{}}'

#: Timestamp layout used in per-window folder names.
WINDOW_LABEL_FORMAT = "yyyyMMdd'T'HHmmss"


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Unordered, sharded text files, one line per row."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row; NULL fields are written as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def append_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create the table if needed and append; a rerun appends the rows again."""
    writer = df.write.mode("append").format("parquet")
    if path and not df.sparkSession.catalog.tableExists(name):
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def bulk_action_lines(document: Column) -> Column:
    """The action line and its JSON document as one two-line text value.

    Keeping both lines in one row guarantees that a pair never spans files.
    """
    return F.concat(F.lit(BULK_ACTION + "\n"), document)


def write_bulk_index(documents: DataFrame, path: str, column: str = "document") -> None:
    """Search-index bulk files from a column of JSON documents."""
    write_text(documents.select(bulk_action_lines(F.col(column)).alias("value")), path)


def window_label(start: Column, end: Column) -> Column:
    """Folder label ``<start>-<end>`` of a window, each as ``yyyyMMdd'T'HHmmss``."""
    return F.concat(
        F.date_format(start, WINDOW_LABEL_FORMAT), F.lit("-"), F.date_format(end, WINDOW_LABEL_FORMAT)
    )


def write_per_window(
    df: DataFrame,
    path: str,
    column: str = "value",
    start: str = "window_start",
    end: str = "window_end",
    shards: int | None = None,
) -> None:
    """A separate file set per window under ``window=<start>-<end>``.

    With ``shards`` set, each window folder holds at most that many files:
    rows are hash-partitioned on (window, shard) so one task owns each pair.
    Rows without a window are an error.
    """
    if start not in df.columns or end not in df.columns:
        raise ValueError(f"write_per_window needs window columns {start!r} and {end!r}")
    labelled = df.select(
        F.col(column).alias("value"),
        F.when(F.col(start).isNotNull(), window_label(F.col(start), F.col(end)))
        .otherwise(F.raise_error(F.lit("row without a window")))
        .alias("window"),
    )
    if shards:
        shard = F.pmod(F.xxhash64("value"), F.lit(shards))
        labelled = labelled.repartition("window", shard)
    labelled.write.mode("overwrite").partitionBy("window").text(path)
