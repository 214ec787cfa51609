"""Removal of lines that many documents share, such as menus and licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import let, packed, text_of, unpacked
from paddock.llm.storage import stored

# Not $, which also matches before a last line end of any script.
_EDGES = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.regexp_replace(line, _EDGES, ""),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def drop_common_lines(docs: DataFrame, min_documents: int = 10,
                      min_chars: int = 1, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Drop lines whose key at least ``min_documents`` documents hold.

    Keys shorter than ``min_chars`` always stay.  The other lines keep their
    order and bytes.  All columns of ``docs`` return, with the cleaned text,
    ``n_lines`` (before) and ``n_dropped``; a null text counts as one empty
    line and becomes an empty text.  ``id_column`` must be unique; a column
    of ``docs`` named like an added one is replaced.

    Only 128-bit hashes of lines are exchanged to find the common ones, each
    combined within its task first.  The table of common lines is stored, so
    Spark knows its size and splits a line that a large part of all
    documents hold over many tasks.
    """
    doc_id = F.col(id_column).alias("_id")
    text = text_of(text_column)
    lines = docs.select(doc_id, F.posexplode(F.split(text, "\n", -1))
                        .alias("_position", "_line"))
    keyed = lines.withColumn("_key", line_key(F.col("_line"))) \
        .where(F.length("_key") >= min_chars) \
        .select("_id", "_position", F.md5("_key").alias("_hash"))
    keyed = stored(keyed.withColumn("_hash", F.unhex("_hash")), "line-hashes")

    within = keyed.groupBy("_id", "_hash").agg(F.lit(1).alias("_one"))
    common = stored(within.groupBy("_hash").agg(F.count("_one").alias("_n"))
                    .where(F.col("_n") >= min_documents).select("_hash"),
                    "common-lines")
    dropped = keyed.join(common, "_hash").groupBy("_id").agg(
        F.sort_array(F.collect_list("_position")).alias("_dropped"))

    # Whole runs of lines between dropped positions are copied at once.
    joined = packed(docs, _id=F.col(id_column)).join(dropped, "_id", "left")
    text = F.coalesce(F.col("row")[text_column].cast("string"), F.lit(""))
    all_lines = F.split(text, "\n", -1)
    kept = F.when(F.col("_dropped").isNull(), text).otherwise(
        F.array_join(_between(all_lines, F.col("_dropped")), "\n"))
    return unpacked(joined, docs, {
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")},
        {text_column: kept})


def _between(lines: Column, dropped: Column) -> Column:
    """The lines at all positions that ``dropped`` (ascending) leaves out."""
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), dropped),
        F.concat(dropped, F.array(F.size(lines))),
        lambda a, b: F.struct(a.alias("after"), b.alias("before")))
    return let({"lines": lines, "gaps": gaps}, lambda v: F.flatten(
        F.transform(v["gaps"], lambda gap: F.slice(
            v["lines"], gap["after"] + 2,
            gap["before"] - gap["after"] - 1))))
