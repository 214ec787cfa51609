"""Aggregations.

Every aggregate here has a partial, map-side step, so a hot key (one session
holding a large share of all rows) is combined inside each task before the
shuffle instead of landing whole on one task.  Exact quantiles work on distinct
values and their counts, not on rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import (
    VALUE_DECIMAL, col, exact_mean, exact_percentile, present, rounded,
)
from paddock.session import checkpoint_root

SUMMARY_FIELDS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _finish(value: Column, digits: int | None, half_even: bool) -> Column:
    """A decimal statistic as a double, rounded when ``digits`` is given."""
    if digits is None:
        return value.cast("double")
    return rounded(value, digits, half_even)


def _round_double(value: Column, digits: int | None, half_even: bool) -> Column:
    if digits is None:
        return value.cast("double")
    return rounded(value.cast("decimal(38,12)"), digits, half_even)


def _summary(c: str, digits: int | None, half_even: bool) -> list[Column]:
    """Count, exact mean, sample std, min, interpolated quartiles and max of
    one column.  Nulls are skipped; the std of a single value is null; a
    column without values gives count 0 and nulls elsewhere."""
    quartiles = [exact_percentile(c, q) for q in (0.25, 0.5, 0.75)]
    exact = [exact_mean(c), *quartiles]
    mean, q25, q50, q75 = [_finish(v, digits, half_even) for v in exact]
    std, low, high = [_round_double(v, digits, half_even) for v in (
        F.stddev_samp(col(c)), F.min(col(c)), F.max(col(c)))]
    return [v.alias(name) for v, name in zip(
        (F.count(col(c)), mean, std, low, q25, q50, q75, high),
        SUMMARY_FIELDS)]


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None,
             digits: int | None = None, half_even: bool = True,
             long_form: bool = True) -> DataFrame:
    """``count, mean, std, min, q25, q50, q75, max`` per column.

    With ``long_form`` the result has one row per column with a
    ``column_name``; otherwise one row per group with the statistics of a
    single column as top-level columns.
    """
    by = by or []
    if not long_form:
        if len(cols) != 1:
            raise ValueError("wide form describes exactly one column")
        return df.groupBy(*by).agg(*_summary(cols[0], digits, half_even))
    if by or digits is not None:
        raise ValueError("long form has no groups and does not round")
    return _describe_columns(df, cols)


def _describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Counts each distinct value of each column, then finds the quartiles by
    their ranks: values lie in ranges, and the counts of earlier ranges, one
    row for each, tell the ranks at which a range starts.  No task holds more
    than one range."""
    def pairs(value) -> Column:
        return F.inline(F.array(*[F.struct(
            F.lit(c).alias("column_name"), value(c).cast("double")
            .alias("value")) for c in cols]))

    # One empty value per column keeps columns of an empty table.
    values = df.select(pairs(F.col)).union(
        df.sparkSession.range(1).select(pairs(lambda c: F.lit(None))))
    counted = values.groupBy("column_name", "value").agg(
        F.count("value").alias("n"),
        F.sum(F.col("value").cast(VALUE_DECIMAL)).alias("total"))
    checkpoint_root(df.sparkSession)
    # The checkpoint fixes the borders, which sampling chooses anew each time.
    ranges = counted.repartitionByRange("column_name", "value").withColumn(
        "range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("column_name", "range").agg(
        F.sum("n").alias("size"))
    column = Window.partitionBy("column_name").orderBy("range")
    starts = sizes.select("column_name", "range", (
        F.sum("size").over(column) - F.col("size")).alias("start"))
    n = F.sum("n")
    whole = ranges.groupBy("column_name").agg(
        n.alias("count"), F.try_divide(F.sum("total"), n.cast(
            "decimal(20,0)")).cast("double").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    within = Window.partitionBy("column_name", "range").orderBy("value")
    end = F.col("start") + F.sum("n").over(within)
    ranked = ranges.join(starts, ["column_name", "range"]) \
        .withColumn("end", end).join(whole, "column_name")

    def quartile(q: float) -> Column:
        """Between the values at the two ranks (from 0) around the place."""
        place = q * (F.col("count") - 1)

        def at(rank: Column) -> Column:
            own = (F.col("end") > rank) & (F.col("end") - F.col("n") <= rank)
            return F.max(F.when(own, F.col("value")))
        low, high = at(F.floor(place)), at(F.ceil(place))
        part = F.max(place - F.floor(place))
        return F.when(low == high, low).otherwise(
            (1 - part) * low + part * high).cast("decimal(28,12)") \
            .cast("double")

    spread = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2))
    found = ranked.groupBy("column_name", "count", "mean", "min", "max").agg(
        spread.alias("spread"), *[quartile(q).alias(name) for q, name in (
            (0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return found.withColumn("std", F.when(F.col("count") > 1, F.sqrt(
        F.col("spread") / (F.col("count") - 1)))) \
        .select("column_name", *SUMMARY_FIELDS)


def group_stats(df: DataFrame, keys: list[str], c: str,
                digits: int | None = None, half_even: bool = True
                ) -> DataFrame:
    """Count, exact mean, interpolated median, sample std, min and max of
    ``c`` per group."""
    return df.groupBy(*keys).agg(
        F.count(col(c)).alias("n"),
        _finish(exact_mean(c), digits, half_even).alias("mean"),
        _finish(exact_percentile(c, 0.5), digits, half_even)
        .alias("median"),
        _round_double(F.stddev_samp(col(c)), digits, half_even).alias("std"),
        _round_double(F.min(col(c)), digits, half_even).alias("min"),
        _round_double(F.max(col(c)), digits, half_even).alias("max"))


def value_counts(df: DataFrame, dims: list[str],
                 count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value of each column in ``dims``, in one
    scan: rows become (dimension, value-as-text) pairs that are counted
    together.  Booleans print as ``true``/``false``."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.col(d).cast("string").alias("value"))
                      for d in dims])
    return (df.select(F.inline(pairs))
            .filter(F.col("value").isNotNull())
            .groupBy("dimension", "value").agg(F.count("*").alias(count_name)))


def count_distinct(df: DataFrame, c: str) -> Column:
    return F.count_distinct(F.col(c))


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, total, present, missing`` per column, in one pass.
    NaN counts as missing; an empty array counts as present."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)

    def is_present(c):
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            return present(c)
        return F.col(c).isNotNull()

    aggs = [F.count("*").alias("_total")] + [
        F.count_if(is_present(c)).alias(f"_p{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col("_total").alias("total"),
                              F.col(f"_p{i}").alias("present"),
                              (F.col("_total") - F.col(f"_p{i}"))
                              .alias("missing"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def count_when(df: DataFrame, keys: list[str], **conditions: Column
               ) -> DataFrame:
    """Conditional counts per group, e.g. ``wins=position == 1``."""
    return df.groupBy(*keys).agg(*[F.count_if(cond).alias(name)
                                   for name, cond in conditions.items()])


def sequence_string(values: str | Column, order: str | Column,
                    sep: str) -> Column:
    """Aggregate expression: non-null values joined by ``sep`` in ``order``.

    Null values are skipped; when every value is null the result is null.
    Meant for small groups (a car's stints in one race).
    """
    v, o = col(values), col(order)
    ordered = F.array_sort(F.collect_list(F.struct(o.alias("o"), v.alias("v"))))
    joined = F.array_join(F.transform(ordered, lambda x: x["v"]), sep)
    return F.when(F.count(v) > 0, joined)


def last_non_null(value: str | Column, order: str | Column) -> Column:
    """Aggregate expression: the value at the highest ``order`` among rows
    where the value is not null (null when there is none)."""
    v = col(value)
    return F.max_by(v, F.when(v.isNotNull(), col(order)))


def extreme_row(df: DataFrame, keys: list[str], order: list[str | Column],
                largest: bool = False) -> DataFrame:
    """The whole row with the smallest (or largest) ``order`` tuple per group;
    later ``order`` entries break ties.  Rows whose first order value is null
    never win."""
    first = col(order[0])
    body = F.struct(*[F.col(c) for c in df.columns])
    key = F.when(first.isNotNull(), F.struct(*[col(o) for o in order]))
    pick = F.max_by(body, key) if largest else F.min_by(body, key)
    agg = df.groupBy(*keys).agg(pick.alias("_row")) if keys else \
        df.agg(pick.alias("_row"))
    return agg.filter(F.col("_row").isNotNull()).select("_row.*")


def pivot_wide(df: DataFrame, index: list[str], column: str, value: str,
               values: list, prefix: str = "", fill=0) -> DataFrame:
    """Long to wide with a fixed list of column values, summing duplicates
    and zero-filling absent cells."""
    wide = df.groupBy(*index).pivot(column, values).agg(F.sum(value))
    renamed = wide.withColumnsRenamed({str(v): f"{prefix}{v}" for v in values})
    return renamed.na.fill(fill, subset=[f"{prefix}{v}" for v in values])


def collapse_tail(df: DataFrame, label: str, count: str, other: str,
                  at_most: int = 1) -> DataFrame:
    """Merge labels whose count is at most ``at_most`` into one ``other``
    row whose count is their sum; the row is absent when nothing merges."""
    merged = F.when(F.col(count) <= at_most, other).otherwise(F.col(label))
    return df.groupBy(merged.alias(label)).agg(
        F.sum(count).cast("bigint").alias(count))


def agree(a: str | Column, b: str | Column) -> Column:
    """True when both values are present and equal; a null or NaN on
    either side is a disagreement (so two nulls disagree)."""
    return F.coalesce(present(a) & present(b) & (col(a) == col(b)),
                      F.lit(False))


def compare_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Whether two columns always agree and on how many rows they differ."""
    return df.agg(F.count_if(~agree(a, b)).alias("n_differ")) \
        .withColumn("always_equal", F.col("n_differ") == 0)


def resample_mean(df: DataFrame, ts: str, keys: list[str], cols: list[str],
                  every: str = "5 minutes", digits: dict | int | None = 1,
                  half_even: bool = True, label: str = "date") -> DataFrame:
    """Exact means of ``cols`` per key and tumbling time bucket (left-closed,
    labelled by its start, aligned to the epoch in UTC).  Buckets where any
    mean is null are dropped.  ``digits`` may give one precision per column
    (None keeps a mean unrounded)."""
    bucket = F.window(F.col(ts), every).start.alias(label)
    means = []
    for c in cols:
        d = digits.get(c) if isinstance(digits, dict) else digits
        means.append(_finish(exact_mean(c), d, half_even).alias(c))
    out = df.groupBy(*keys, bucket).agg(*means)
    return out.filter(reduce(lambda x, y: x & y,
                             [F.col(c).isNotNull() for c in cols]))


def row_loss(df: DataFrame, keep: Column) -> DataFrame:
    """Rows before and after a filter and the difference, in one pass."""
    out = df.agg(F.count("*").alias("rows_before"),
                 F.count_if(keep).alias("rows_after"))
    return out.withColumns({
        "rows_removed": F.col("rows_before") - F.col("rows_after"),
        "pct_removed": F.when(F.col("rows_before") > 0,
                              100.0 * (F.col("rows_before") - F.col(
                                  "rows_after")) / F.col("rows_before")),
    })
