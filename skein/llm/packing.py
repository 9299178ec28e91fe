"""Carry a table's own columns past helper columns, whatever they are called."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def carried(columns: Sequence[str]) -> list[str]:
    """The names ``own0``, ``own1`` and so on, one for each column."""
    return [f"own{i}" for i in range(len(columns))]


def packed(columns: Sequence[str]) -> list[Column]:
    """The columns under the names of :func:`carried`."""
    return [F.col(f"`{c}`").alias(own) for c, own in zip(columns, carried(columns))]


def unpacked(columns: Sequence[str]) -> list[Column]:
    """The columns under their own names again."""
    return [F.col(own).alias(c) for c, own in zip(columns, carried(columns))]
