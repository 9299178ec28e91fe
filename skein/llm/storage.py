"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skein.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there ever after."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
