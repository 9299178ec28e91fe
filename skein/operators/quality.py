"""Data-quality operators: required fields and multiset differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _missing_terms(schema: StructType, prefix: str, guard: Column | None) -> list[tuple[str, Column]]:
    terms = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        col = F.col(path)
        if not field.nullable:
            miss = col.isNull() if guard is None else (guard & col.isNull())
            terms.append((path, miss))
        if isinstance(field.dataType, StructType):
            present = col.isNotNull() if guard is None else (guard & col.isNotNull())
            terms.extend(_missing_terms(field.dataType, path + ".", present))
    return terms


def missing_reason(schema: StructType) -> Column:
    """``missing:<field>`` for the first required field of ``schema`` that is
    NULL in a row, else NULL.  Children of a nullable record count only where
    the record is present."""
    reason = F.lit(None).cast("string")
    for path, miss in reversed(_missing_terms(schema, "", None)):
        reason = F.when(miss, F.lit(f"missing:{path}")).otherwise(reason)
    return reason


def enforce_required(df: DataFrame, schema: StructType, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply the ``required`` modes of a sink schema.

    Returns (rows, rejects); rejects carry ``reason`` = ``missing:<field>``.
    An empty string is present.  With ``strict=True`` a missing field fails
    the job instead, and no rejects are returned.
    """
    reason = missing_reason(schema)
    if strict:
        failing = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("required field "), reason)).cast("boolean"))
        return df.where(failing.isNull()), df.where(F.lit(False)).withColumn("reason", F.lit(None).cast("string"))
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def diff_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows present in one multiset and not the other, with ``side``
    (``unexpected`` or ``missing``); no rows means equal."""
    expected = expected.select(*actual.columns)
    return actual.exceptAll(expected).withColumn("side", F.lit("unexpected")).unionByName(
        expected.exceptAll(actual).withColumn("side", F.lit("missing"))
    )
