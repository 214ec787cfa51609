"""Column helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(values: dict[str, Column], body: Callable[[Column], Column]) -> Column:
    """``body`` of a struct of ``values``, each computed once for a row.

    Inside a lambda a plain expression would be computed anew for every
    element; a lambda's own variable is not.
    """
    bound = F.struct(*[c.alias(name) for name, c in values.items()])
    return F.get(F.transform(F.array(bound), body), F.lit(0))


def text_of(name: str) -> Column:
    """The text column, null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE, -1), lambda w: w != "")


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside ``row``, a struct of all of ``docs``' own columns, so
    that no name of theirs can clash with one that an operator uses."""
    return docs.select(F.struct(*docs.columns).alias("row"),
                       *[c.alias(name) for name, c in columns.items()])


def unpacked(rows: DataFrame, docs: DataFrame,
             added: dict[str, Column] | None = None,
             changed: dict[str, Column] | None = None) -> DataFrame:
    """The columns of ``docs`` out of ``row``, some with ``changed`` values,
    and behind them the ``added`` ones, which replace own columns of their
    names."""
    added, changed = added or {}, changed or {}
    own = [changed.get(c, F.col("row")[c]).alias(c)
           for c in docs.columns if c not in added]
    return rows.select(*own, *[c.alias(name) for name, c in added.items()])
