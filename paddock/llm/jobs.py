"""The operators over the landed tables ``documents`` and ``pages``.

Each function takes ``(spark, data_dir)`` and returns one row per document,
page or piece.  Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (licenses, line_dedup, mixing, packing, pii, quality,
                         simhash, token_files, warc)
from paddock.llm.columns import text_of, words_of
from paddock.llm.storage import new_folder, stored
from paddock.sources.readers import table_path

SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as records of token ids, written and read back."""
    folder = new_folder(spark, "token-files")
    index = token_files.write_token_files(
        _documents(spark, data_dir), folder,
        tokenizer_file("byte_bpe_50k.json"), end_id=2, special_tokens=True)
    records = token_files.read_token_files(spark, folder, index)
    return records.select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.drop_common_lines(_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2("text", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages as WARC records, archived and read back."""
    folder = new_folder(spark, "archive")
    warc.write_archive(spark.read.parquet(table_path(data_dir, "pages")),
                       folder, captured="2025-01-01T00:00:00Z")
    return warc.read_archive(spark, folder).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as training sequences of 1, 2, 4, ... 2,048 tokens."""
    return packing.pack_documents(
        _documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"),
        end_id=1, special_tokens=True).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for each document."""
    return quality.measure_quality(_documents(spark, data_dir)).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept")


def hide_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets.

    They are derived from the secret ``PII_KEY`` of the environment, so runs
    with one key agree.  Without it every run draws a key of its own.
    """
    key = os.environ.get("PII_KEY") or secrets.token_hex(32)
    return pii.replace_personal_data(_documents(spark, data_dir), key)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHashes differ in four bits or fewer."""
    return simhash.near_copies(_documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
        .alias("fingerprint"), "component_id")


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes in words, targets and the schedule for a table of documents.

    Sources in the order of their names weigh 5, 2, 1, 5, 2, 1, ...
    """
    sizes = stored(docs.select("doc_id", "source", F.size(words_of(text_of(
        "text"))).cast("long").alias("size")), "document-sizes")
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)),
                          (F.col("place") % len(SOURCE_WEIGHTS) + 1))
    targets = stored(mixing.source_targets(sizes, weight), "source-targets")
    return sizes, targets, mixing.mix_sources(sizes, targets)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    sizes, targets, slots = mix(_documents(spark, data_dir))
    taken = slots.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").join(
        targets.select(F.col("source").alias("_s"), "source_size", "target"),
        F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name, and the notices that they hold."""
    scanned = licenses.scan_licenses(_documents(spark, data_dir))
    first = F.transform("places", lambda p: p["first"])
    named = F.transform("places", lambda p: p["label"])

    def listed(labels) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, "notices")).alias("labels"), "score")
