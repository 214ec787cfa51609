"""Row-level operators: projection, de-duplication, null handling, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import present


def select_columns(df: DataFrame, cols: list[str],
                   missing: str = "ignore") -> DataFrame:
    """Project ``cols`` in the given order.  ``missing="ignore"`` skips
    absent columns, ``"error"`` raises, ``"null"`` adds them as nulls."""
    have = set(df.columns)
    absent = [c for c in cols if c not in have]
    if absent and missing == "error":
        raise ValueError(f"missing columns: {absent}")
    out = []
    for c in cols:
        if c in have:
            out.append(F.col(c))
        elif missing == "null":
            out.append(F.lit(None).alias(c))
    return df.select(*out)


def distinct_rows(df: DataFrame, key: tuple[str, ...] | list[str] | None = None
                  ) -> DataFrame:
    """Remove exact repeated rows.

    When rows that agree on ``key`` are known to be copies, the shuffle
    hashes only the key columns (and the map side already drops copies).
    """
    if key:
        return df.dropDuplicates(list(key))
    return df.distinct()


def normalize_nan(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN becomes null in the given (default: all) double columns."""
    doubles = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = [c for c in (cols or doubles) if c in doubles]
    if not targets:
        return df
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in targets})


def drop_missing(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop a row when any listed column is null (or NaN)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    conds = [present(c) if isinstance(types[c], (T.DoubleType, T.FloatType))
             else F.col(c).isNotNull() for c in subset]
    return df.filter(reduce(lambda a, b: a & b, conds))


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Fill nulls; a column that is absent is added as the constant."""
    exprs = {}
    for c, v in defaults.items():
        value = v if isinstance(v, Column) else F.lit(v)
        exprs[c] = F.coalesce(F.col(c), value) if c in df.columns else value
    return df.withColumns(exprs)


def complete_batches(df: DataFrame, batch_key: str,
                     required: list[str]) -> DataFrame:
    """Keep only batches in which every required column has a value on at
    least one row.  A batch where some required column is null throughout is
    dropped whole; lone nulls elsewhere stay.

    One aggregate per batch finds the complete batches (partial aggregation
    keeps it cheap even for a very large batch), then a semi join keeps their
    rows.
    """
    checks = [F.count(F.col(c)) > 0 for c in required]
    complete = (df.groupBy(batch_key)
                .agg(reduce(lambda a, b: a & b, checks).alias("_ok"))
                .filter("_ok").select(batch_key))
    return df.join(complete, batch_key, "left_semi")


def union_batches(*dfs: DataFrame) -> DataFrame | None:
    """Append by column name, keeping duplicates and null-filling columns a
    batch lacks.  Returns None when there are no batches."""
    if not dfs:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
