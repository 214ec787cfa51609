"""Sorts and top-k.

``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its
k best rows, the driver merges k rows per task), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (make the order total with
    tie-breakers); no extension for ties."""
    return df.orderBy(*order).limit(k)


def numbered(df: DataFrame, order: list[Column], name: str = "rank"
             ) -> DataFrame:
    """Number the rows 1..n in ``order``.  For small, already reduced
    results only (the window has no partition)."""
    return df.withColumn(name, F.row_number().over(
        Window.orderBy(*order)).cast("bigint"))


def top_k_groups(df: DataFrame, keys: list[str], measure: Column,
                 name: str, k: int, tie_break: list[Column] | None = None
                 ) -> DataFrame:
    """Aggregate per group, then keep the ``k`` groups with the largest
    measure."""
    agg = df.groupBy(*keys).agg(measure.alias(name))
    return agg.orderBy(F.col(name).desc(), *(tie_break or [])).limit(k)
