"""Join operators.

All joins are equi-joins, but for the time join ``join_latest``, which is a
window over both sides.  The join strategy is left to Spark: a dimension
whose measured size is under ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast (adaptive execution re-checks that with runtime sizes), anything
larger is a sort-merge join whose skewed partitions adaptive execution splits.
Only tables built from literals carry an explicit broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_using(left: DataFrame, right: DataFrame, keys: list[str],
               how: str = "inner") -> DataFrame:
    """Join on same-named keys, keeping one copy of each key column.  Other
    columns present on both sides are taken from ``left``."""
    overlap = [c for c in right.columns if c in left.columns and c not in keys]
    return left.join(right.drop(*overlap), keys, how)


def enrich(fact: DataFrame, dim: DataFrame, keys: list[str],
           attrs: list[str], how: str = "left") -> DataFrame:
    """Attach ``attrs`` of ``dim`` to ``fact`` by ``keys``.

    ``dim`` must be unique on ``keys`` for the fact rows not to multiply;
    de-duplicate the dimension first (see ``distinct_rows``).
    """
    return join_using(fact, dim.select(*keys, *attrs), keys, how)


def join_at_offset(left: DataFrame, right: DataFrame, keys: list[str],
                   left_pos: str, right_pos: str, offset: int = 1,
                   how: str = "left") -> DataFrame:
    """Join where ``right_pos == left_pos + offset`` exactly.

    A stop on lap N meets the stint that starts on lap N + 1 and no other;
    it is an equi-join on a derived key, not a nearest-match join.
    """
    target = "_offset_pos"
    shifted = left.withColumn(target, F.col(left_pos) + F.lit(offset))
    r = right.withColumn(target, F.col(right_pos))
    overlap = [c for c in r.columns if c in shifted.columns
               and c not in keys + [target]]
    out = shifted.join(r.drop(*overlap), keys + [target], how)
    return out.drop(target)


def join_latest(left: DataFrame, right: DataFrame, keys: list[str],
                left_time: str, right_time: str, attrs: list[str],
                ties: list[str] | None = None) -> DataFrame:
    """Attach ``attrs`` of the latest ``right`` row at or before each
    ``left`` row's time, within ``keys``.

    At one instant the largest ``ties`` win.  The attributes are null when
    nothing precedes the row or its time is null; ``right`` rows without a time
    are ignored.  Both sides are sorted together once per key, so no row meets
    more than one other.
    """
    ties = ties or []
    rows = left.select(
        *keys, F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        F.struct(*left.columns).alias("_left"))
    found = right.filter(F.col(right_time).isNotNull()).select(
        *keys, F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)],
        F.struct(*attrs).alias("_found"))
    order = Window.partitionBy(*keys).orderBy(
        "_time", "_side", *[f"_tie{i}" for i in range(len(ties))]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.unionByName(found, allowMissingColumns=True)
            .withColumn("_found", F.last("_found", ignorenulls=True)
                        .over(order))
            .filter(F.col("_side") == 1).select("_left.*", "_found.*"))


def left_lookup(left: DataFrame, right: DataFrame, left_on: str,
                right_on: str) -> DataFrame:
    """Left join on differently named keys; the right key is dropped."""
    return left.join(right, left[left_on] == right[right_on], "left") \
        .drop(right[right_on])


def outer_merge(left: DataFrame, right: DataFrame, keys: list[str],
                fill=0) -> DataFrame:
    """Full outer join of two count tables, zero-filling missing counts."""
    out = left.join(right, keys, "full")
    value_cols = [c for c in out.columns if c not in keys]
    return out.na.fill(fill, subset=value_cols)


def keep_frequent_keys(df: DataFrame, key: str | list[str],
                       more_than: int) -> DataFrame:
    """Rows whose key occurs strictly more than ``more_than`` times."""
    keys = [key] if isinstance(key, str) else key
    frequent = (df.groupBy(*keys).count()
                .filter(F.col("count") > more_than).select(*keys))
    return df.join(frequent, keys, "left_semi")
