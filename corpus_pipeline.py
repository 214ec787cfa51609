"""From raw documents to training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import jobs, line_dedup, mixing, packing, quality, simhash
from paddock.llm.storage import stored
from paddock.sources.readers import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str
              ) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str
                      ) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return _same_columns(line_dedup.drop_common_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str
                     ) -> DataFrame:
    """The first document of every group of near copies."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str
                ) -> DataFrame:
    """Documents in the order and number in which the mix takes them."""
    _, _, slots = jobs.mix(docs)
    return _same_columns(mixing.mixed_documents(docs, slots), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths."""
    return packing.pack_documents(
        docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``; the length follows the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")) \
        .select(*docs.columns)
