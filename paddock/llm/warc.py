"""A web archive that stores every payload once.

The archive is two tables.  ``headers`` holds the exact header block of each
WARC record and the digest of its payload; ``payloads`` holds the bytes of
every distinct payload under its SHA-256.  Joining them gives the original
records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import stored

_PROFILE = ("http://netpreserve.org/warc/1.1/revisit/"
            "identical-payload-digest")
_RECORD = "urn:record:"


def write_archive(pages: DataFrame, folder: str, captured: str,
                  min_revisit_bytes: int = 1000, id_column: str = "page_id",
                  uri_column: str = "url", payload_column: str = "html"
                  ) -> None:
    """Write one WARC record for each row of ``pages``.

    Of the records with one payload of at least ``min_revisit_bytes`` bytes,
    the one with the largest id is a ``response`` and the others are
    ``revisit`` records that refer to it; smaller payloads are all
    responses.  A null payload is empty, a null address an empty one; ids
    must be unique.  ``captured`` is the date of the capture (ISO 8601).
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"),
                         F.lit("").cast("binary"))
    rows = pages.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(uri_column), F.lit("")).alias("uri"),
                        payload.alias("payload"))
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    described = stored(rows.select(
        "id", "uri", digest, F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("long").alias("bytes")),
        "page-digests")
    last = stored(described.groupBy("digest").agg(F.max("id").alias("last")),
                  "payload-owners")
    headers = described.join(last, "digest").select(
        "id", "digest", _header(captured, min_revisit_bytes).alias("header"))
    headers.write.parquet(f"{folder}/headers")
    rows.join(last.select(F.col("last").alias("id"), "digest"), "id") \
        .select("digest", "payload").write.parquet(f"{folder}/payloads")


def _header(captured: str, min_revisit_bytes: int) -> Column:
    revisit = (F.col("bytes") >= min_revisit_bytes) & (
        F.col("id") != F.col("last"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record(number: str) -> Column:
        return F.concat(F.lit(f"<{_RECORD}"), F.col(number), F.lit(">"))

    # A line end in an address would start a header of its own.
    uri = F.regexp_replace("uri", r"[\r\n]", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record("id")),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", record("last")),
            line("WARC-Profile", F.lit(_PROFILE)),
            line("Content-Length", F.lit("0")))).otherwise(F.concat(
                line("Content-Type", F.lit("text/html")),
                line("Content-Length", F.col("bytes").cast("string")))),
        F.lit("\r\n"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive: ``id``, ``record_type``, ``refers_to``,
    ``header``, ``payload`` (in full, for revisits too) and ``record``, the
    bytes of the WARC record.

    A payload that does not match its digest fails the job.
    """
    headers = spark.read.schema("id bigint, digest binary, header string") \
        .parquet(f"{folder}/headers")
    payloads = spark.read.schema("digest binary, payload binary") \
        .parquet(f"{folder}/payloads")
    checked = payloads.select("digest", F.when(
        F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.lit("a payload differs from its digest"))
                   .cast("binary")).alias("payload"))
    kind = _field("WARC-Type", r"(\w+)")
    end = F.lit("\r\n\r\n").cast("binary")
    return headers.join(checked, "digest").select(
        _field("WARC-Record-ID", rf"<{_RECORD}(-?\d+)>").cast("long")
        .alias("id"), kind.alias("record_type"),
        F.when(kind == "revisit", _field(
            "WARC-Refers-To", rf"<{_RECORD}(-?\d+)>").cast("long"))
        .alias("refers_to"), "header", "payload",
        F.when(kind == "revisit", F.concat(
            F.col("header").cast("binary"), end)).otherwise(F.concat(
                F.col("header").cast("binary"), F.col("payload"), end))
        .alias("record"))


def _field(name: str, value: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
