"""Ranking and window-style operators.

Per-key "latest" and "first" rows are aggregates (``max_by``/``min_by`` over
a struct) rather than ``row_number`` windows: an aggregate combines map-side,
so one car or session with a huge number of rows never has to be sorted in
one task.  True window functions are used on aggregated results only, whose
partitions are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import col


def latest_row(df: DataFrame, keys: list[str],
               order: list[str | Column]) -> DataFrame:
    """The whole last row per key by ``order`` (later entries break ties),
    nulls in the other columns included."""
    body = F.struct(*[F.col(c) for c in df.columns])
    pick = F.max_by(body, F.struct(*[col(o) for o in order]))
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def first_row(df: DataFrame, keys: list[str],
              order: list[str | Column]) -> DataFrame:
    """The whole first row per key by ``order`` (later entries break ties)."""
    body = F.struct(*[F.col(c) for c in df.columns])
    pick = F.min_by(body, F.struct(*[col(o) for o in order]))
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def rank_with_ties(df: DataFrame, keys: list[str], order: Column,
                   name: str = "rank", max_rank: int | None = None
                   ) -> DataFrame:
    """Competition rank (1, 1, 3) within each group; ``max_rank`` keeps
    ranks up to it, ties included (planned as a window group limit)."""
    w = Window.partitionBy(*keys).orderBy(order) if keys else \
        Window.orderBy(order)
    out = df.withColumn(name, F.rank().over(w).cast("bigint"))
    if max_rank is not None:
        out = out.filter(F.col(name) <= max_rank)
    return out


def share_within(df: DataFrame, keys: list[str], count: str,
                 name: str = "pct") -> DataFrame:
    """Each row's percentage of its group's total ``count`` (a decimal,
    exact before any rounding)."""
    total = F.sum(count).over(Window.partitionBy(*keys))
    return df.withColumn(
        name, F.col(count).cast("decimal(20,0)") * 100
        / total.cast("decimal(20,0)"))


def gap_to_best(df: DataFrame, keys: list[str], c: str,
                name: str = "gap_to_best") -> DataFrame:
    """Value minus the smallest value of its group."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn(name, F.col(c) - F.min(c).over(w))


def endpoint_change(df: DataFrame, c: str, order: str) -> DataFrame:
    """``c`` at the smallest ``order`` minus ``c`` at the largest, as a one
    row table."""
    return df.agg((F.min_by(c, order) - F.max_by(c, order)).alias("change"))
