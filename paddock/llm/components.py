"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach.

    ``links`` holds two comparable columns, ``a`` and ``b``, in any order and
    with repetitions; nodes without a link have no row.  Every pass moves each
    node's links to its smallest neighbour, first from the larger neighbours
    and then from the smaller ones, until all links lead to the smallest node
    of their component.  The number of passes grows with the logarithm of the
    longest path.  Neighbours are never collected: passes only take minima
    and join, and each is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    before = None
    while (state := _summary(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")) \
            .withColumn("m", F.least("a", "m"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least.select("a", "m")).distinct(),
                       "links")
    roots = links.select(F.col("b").alias("node"),
                         F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"),
                        F.col("b").alias("component")).union(roots)


def _summary(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast(
        "decimal(38,0)"))).first()
