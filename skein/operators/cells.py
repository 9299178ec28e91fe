"""Wide-column account store held as long-format cells
``(row_key, family, qualifier, value, version)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.common import DEFAULT_BROADCAST_BYTES, lookup_join

CELL_KEY = ["row_key", "family", "qualifier"]

#: Family and qualifiers that make up an account record.
ACCOUNT_FAMILY = "d"
ACCOUNT_QUALIFIERS = ["fullname", "email", "dob"]


def _winners(cells: DataFrame, puts: DataFrame, by: list[str]) -> DataFrame:
    """The value that counts among those alike in ``by``: of the greatest version, then a put before a stored cell, then the greater value."""
    candidates = cells.select(*CELL_KEY, "value", "version", F.lit(0).alias("is_put")).unionByName(
        puts.select(*CELL_KEY, "value", "version", F.lit(1).alias("is_put"))
    )
    found = candidates.groupBy(*by).agg(F.max(F.struct("version", "is_put", "value")).alias("w"))
    return found.select(*CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version"))


def upsert_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Newest version of every cell over stored cells and puts.

    On equal versions a put beats a stored cell, then the greater value in
    unsigned byte order wins; exact repeats change nothing.
    """
    return _winners(cells, puts, CELL_KEY)


def cell_history(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Each value that a cell has had, from version ``valid_from`` until ``valid_to``, NULL for the present one.

    Where values share a version, the one that :func:`upsert_cells` would keep
    counts.  Writing the same value again is no change.
    """
    in_order = Window.partitionBy(*CELL_KEY).orderBy("version")
    before = F.lag(F.struct("value")).over(in_order)
    changes = _winners(cells, puts, [*CELL_KEY, "version"]).withColumn("before", before).where("before is null or not before.value <=> value")
    return changes.select(*CELL_KEY, "value", F.col("version").alias("valid_from"), F.lead("version").over(in_order).alias("valid_to"))


def _utf8(binary):
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def cells_to_rows(cells: DataFrame, family: str = ACCOUNT_FAMILY, qualifiers: list[str] | None = None) -> DataFrame:
    """One record per row key having any cell; each qualifier of ``family``
    from its newest version (ties to the greater value), decoded as UTF-8.

    Cells are not pre-filtered: a row with only other families still exists.
    """
    quals = qualifiers or ACCOUNT_QUALIFIERS
    in_family = F.col("family") == family
    aggs = [
        F.max(F.when(in_family & (F.col("qualifier") == q), F.struct("version", "value"))).alias(q) for q in quals
    ]
    return cells.groupBy("row_key").agg(*aggs).select(
        F.col("row_key").alias("username"), *[_utf8(F.col(f"{q}.value")).alias(q) for q in quals]
    )


def lookup_accounts(
    keys: DataFrame,
    accounts: DataFrame,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Get-by-key for a whole table of usernames; ``found`` is false for misses."""
    marked = accounts.withColumn("found", F.lit(True))
    joined = lookup_join(keys, marked, "username", "left", max_broadcast_bytes)
    return joined.withColumn("found", F.coalesce("found", F.lit(False)))
