"""Column expressions used throughout the analyses.

All are built-in Spark expressions, so they run inside whole-stage codegen.

Exact arithmetic.  Means that are reported rounded or compared are computed on
the decimal values that the feed carries: each value is summed as a decimal
with 18 places, so the result does not depend on partitioning.  Percentiles are
interpolated between raw values and then taken as decimals, so equal ones tie.
Rounding is applied to the decimal with the rule the report asks for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holds any timing value as given; sums of up to 10^10 of them fit as well.
VALUE_DECIMAL = "decimal(28,18)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN in a double column becomes null; other values pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """Decimal text of each part joined by ``sep``: car 44, session 9912
    gives ``44_9912``.  A null part makes the key null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col(c).cast("string"))
    return F.concat(*parts)


def map_values(c: str | Column, mapping: dict, default=None) -> Column:
    """Dictionary lookup; ``default`` (a constant or a column) when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), col(c))
    if default is None:
        return looked_up
    default = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(looked_up, default)


def parse_instant(c: str | Column) -> Column:
    """ISO-8601 text with a UTC offset, with or without a fraction of a
    second, as a timestamp; text that does not parse gives null."""
    return F.try_to_timestamp(col(c))


def round_decimal(value: Column, digits: int, half_even: bool) -> Column:
    return F.bround(value, digits) if half_even else F.round(value, digits)


def exact_mean(c: str | Column) -> Column:
    """Exact decimal mean of the non-null values (null when there are none)."""
    return F.try_divide(F.sum(col(c).cast(VALUE_DECIMAL)),
                        F.count(col(c)).cast("decimal(20,0)"))


def exact_percentile(c: str | Column, q: float) -> Column:
    """Linearly interpolated percentile (as pandas and SQL ``quantile_cont``)
    as a decimal: 1, 2, 3, 10 give 1.75, 2.5, 4.75 for the quartiles."""
    return F.percentile(col(c), F.lit(q)).cast("decimal(28,12)")


def rounded(value: Column, digits: int, half_even: bool) -> Column:
    """Round a decimal expression and return it as a double.

    ``half_even`` follows the convention of dataframe libraries (0.25 gives
    0.2); otherwise halves go away from zero as in SQL ``ROUND`` (0.25 gives
    0.3).
    """
    return round_decimal(value, digits, half_even).cast("double")


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double column with halves to even, on its decimal value."""
    return rounded(col(c).cast("decimal(38,10)"), digits, True)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round a double column with halves away from zero, on its decimal
    value."""
    return rounded(col(c).cast("decimal(38,10)"), digits, False)


def lap_time_label(seconds: str | Column) -> Column:
    """``m:ss.fff``: 80.901 gives ``1:20.901`` and 65.0 gives ``1:05.000``.
    Minutes are split off first, then the rest is printed to 3 decimals."""
    s = col(seconds)
    minutes = F.floor(s / 60).cast("bigint")
    rest = s - minutes * 60
    return F.format_string("%d:%06.3f", minutes, rest)


def gap_label(gap: str | Column) -> Column:
    """``+0.123s`` for a gap in seconds."""
    return F.format_string("+%.3fs", col(gap))


def strip_text(c: str | Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
