"""A training order that mixes sources by weight.

Each source's documents are shuffled and laid end to end as a stream of
words, which is cut into blocks of equal size.  The slots of the schedule lie
on a van der Corput sequence: slot k reads the point that has k's binary
digits reversed, and the source whose share of the line from 0 to 1 holds
that point comes next.  Any stretch of the schedule then holds every source
in nearly its share.  A source's slots take its blocks in order, so a second
pass over a source starts only after the first is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.columns import packed, unpacked
from paddock.llm.storage import stored

_SPAN = 20_000  # documents or slots that one window numbers


def source_targets(docs: DataFrame, weight: Column, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` in words.

    The sources share ``share`` times all words by weight.  No target exceeds
    ``most`` times its source's size; what lies above is shared by the other
    sources, again by weight.  ``weight`` is a column over ``source`` and
    ``place``, the source's place in the order of names (from 0, null last).
    ``docs`` holds ``source`` and ``size``.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    sources = docs.groupBy("source").agg(
        F.sum("size").cast("long").alias("source_size"))
    sources = sources.withColumn("place", F.row_number().over(names) - 1) \
        .withColumn("weight", weight.cast("double"))
    # Sources reach their limit in the order of size by weight.  The first
    # that stays below it fixes the level for all that follow.
    limit = F.col("source_size") * most
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (share * F.sum("source_size").over(everywhere)
             - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    below = F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level"))
    return sources.withColumn("_level", level).withColumn(
        "_level", F.max(below).over(everywhere)).select(
        "source", "source_size", "place", "weight", F.when(
            F.col("_level").isNull(), limit).otherwise(F.least(
                limit, F.col("_level") * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, targets: DataFrame, block: int = 1000,
                seed: int = 0) -> DataFrame:
    """The schedule: which words of which document each slot takes.

    ``docs`` holds ``doc_id``, ``source`` and ``size`` (words), ``targets``
    what :func:`source_targets` returns.  Columns: ``slot`` (ascending in
    training order), ``place`` (of the source), ``doc_id``, ``pass`` (0 for
    the first), ``first`` (word of the document, from 0) and ``words``.  A
    source takes its target, rounded down to a whole word.  Documents without
    words have no row.  The same seed gives the same schedule.
    """
    placed = docs.where("size > 0").join(
        targets.select(F.col("source").alias("_s"), "place"),
        F.col("source").eqNullSafe(F.col("_s")))
    stream = _laid_out(placed.select("place", "doc_id", "size"), seed)
    wanted = targets.select("place", "source_size", F.floor("target")
                            .alias("target")).where("target > 0")

    # Each pass puts the whole stream behind the last; blocks cut it anew.
    passes = stream.join(wanted, "place").select(
        "*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col(
            "source_size")).cast("int") - 1)).alias("pass"))
    begin = F.col("pass") * F.col("source_size") + F.col("before")
    end = F.least(begin + F.col("size"), F.col("target"))
    pieces = passes.select("place", "doc_id", "pass", begin.alias("begin"),
                           end.alias("end")).where("begin < end").select(
        "*", F.explode(F.expr(
            f"sequence(begin div {block}, (end - 1) div {block})"))
        .alias("rank"))
    low = F.greatest("begin", F.col("rank") * block)
    high = F.least("end", (F.col("rank") + 1) * block)
    pieces = pieces.select(
        "place", "rank", "doc_id", "pass", (low - F.col("begin"))
        .alias("first"), (high - low).alias("words"))
    return pieces.join(schedule(wanted, block), ["place", "rank"]).select(
        "slot", "place", "doc_id", "pass", "first", "words")


def mixed_documents(docs: DataFrame, slots: DataFrame) -> DataFrame:
    """The documents in training order, with the columns of ``docs``.

    A document appears whole, once for each pass that takes any of it, where
    its first slot is.  The last document of a source may thus exceed the
    source's target.  ``docs`` must be unique by ``doc_id``.
    """
    passes = slots.groupBy("doc_id", "pass").agg(F.min("slot").alias("slot"))
    rows = packed(docs, doc_id=F.col("doc_id")).join(passes, "doc_id")
    return unpacked(rows.repartitionByRange("slot").sortWithinPartitions(
        "slot", "doc_id").select("row"), docs)


def schedule(wanted: DataFrame, block: int) -> DataFrame:
    """``slot``, ``place`` and ``rank`` of every block that is wanted.

    Each source holds as many neighbouring points i / 2^b of the line as it
    needs blocks.  Reversing the b digits of i gives the point's slot, as the
    sequence visits every point once.
    """
    counts = wanted.select("place", F.ceil(F.col("target") / block)
                           .alias("blocks"))
    up_to = Window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    shares = counts.withColumn("_end", F.sum("blocks").over(up_to)) \
        .withColumn("_all", F.sum("blocks").over(Window.partitionBy()))
    digits = F.length(F.bin(F.col("_all")))
    spans = shares.select(
        "place", digits.alias("_digits"), (F.col("_end") - F.col("blocks"))
        .alias("_from"), "_end", F.explode(F.expr(
            f"sequence(0L, (blocks - 1) div {_SPAN})")).alias("_span"))
    spans = spans.repartition("place", "_span")
    points = spans.select("place", "_digits", F.explode(F.sequence(
        F.col("_from") + F.col("_span") * _SPAN,
        F.least(F.col("_end"), F.col("_from") + (F.col("_span") + 1) * _SPAN)
        - 1)).alias("_point"))
    slots = points.select("place", F.conv(F.reverse(F.lpad(
        F.bin("_point"), F.col("_digits"), "0")), 2, 10).cast("long")
        .alias("slot"))
    return running(slots, "place", "slot", F.lit(1), "slots") \
        .select("slot", "place", F.col("before").alias("rank"))


def _laid_out(docs: DataFrame, seed: int) -> DataFrame:
    """The words before each document in its source's shuffled stream."""
    shuffled = docs.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    return running(shuffled, "place", "_draw", F.col("size"), "streams",
                   "doc_id").drop("_draw")


def running(rows: DataFrame, group: str, order: str, amount: Column,
            purpose: str, *ties: str) -> DataFrame:
    """Adds ``before``: the amounts of the group's earlier rows.

    The range of ``order`` is cut into equal parts, each numbered by itself;
    the totals of earlier parts, one row for each, are added.  This suits an
    evenly spread order, and no window holds all rows of a large group.
    """
    spread = rows.agg(F.count("*"), F.min(order), F.max(order)).first()
    n, low, high = spread[0], spread[1] or 0, spread[2] or 0
    parts = n // _SPAN + 1
    width = (high - low) // parts + 1
    cut = F.expr(f"cast((cast({order} as decimal(20,0)) - {low}BD) "
                 f"div {width}BD as bigint)")
    rows = stored(rows.withColumn("_part", cut).withColumn(
        "_amount", amount.cast("long")), purpose)
    totals = rows.groupBy(group, "_part").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.select(group, "_part", F.coalesce(
        F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_part").orderBy(order, *ties) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("before", F.sum("_amount").over(within)
                           - F.col("_amount")) \
        .join(totals, [group, "_part"]).withColumn(
            "before", F.col("before") + F.col("_base")) \
        .drop("_part", "_base", "_amount")
