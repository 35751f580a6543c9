"""Numbering the rows of small, already aggregated results.

The results numbered here have one row per carrier, weekday or airport, so
their size is bounded by the number of such codes, not by the flight count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Prepend a 1-based ``position`` in the given total order."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def top_k_positioned(df: DataFrame, k: int, *order: Column, name: str = "position") -> DataFrame:
    """The first ``k`` rows of the order, numbered.  ``limit`` after a sort is
    planned as a bounded top-k per partition, so no full sort happens."""
    return with_position(df.orderBy(*order).limit(k), *order, name=name)
