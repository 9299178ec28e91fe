"""Add columns computed from a text column in numpy, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.llm.words import slices


def with_text_columns(docs: DataFrame, text_column: str, added: str, compute: Callable[[pa.Array], Sequence], keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from each batch of texts.

    ``added`` declares them; a column of ``docs`` with the same name is
    replaced.  ``keep`` names the columns of ``docs`` to return, all by default.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema if f.name not in new.names and (keep is None or f.name in keep)]

    def rows(batches):
        for batch in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch.column(text_column)))], names=[*(f.name for f in kept), *new.names])

    read = [f"`{c}`" for c in dict.fromkeys([*(f.name for f in kept), text_column])]
    return docs.select(*read).mapInArrow(rows, StructType([*kept, *new]))


def with_computed(docs: DataFrame, inputs: Sequence[Column], added: str, compute: Callable[..., Sequence], keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from batches of ``inputs``, the first of which is text.

    ``added`` declares them; a column of ``docs`` with the same name is
    replaced.  ``keep`` names the columns of ``docs`` to return, all by default.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema if f.name not in new.names and (keep is None or f.name in keep)]
    places = range(len(inputs))

    def rows(batches):
        for batch in slices(batches, "in0"):
            found = compute(*(batch.column(f"in{i}") for i in places))
            yield pa.RecordBatch.from_arrays([*batch.columns[len(places) :], *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)], names=[*(f.name for f in kept), *new.names])

    read = [c.alias(f"in{i}") for i, c in enumerate(inputs)] + [F.col(f"`{f.name}`").alias(f"kept{i}") for i, f in enumerate(kept)]
    return docs.select(*read).mapInArrow(rows, StructType([*kept, *new]))
