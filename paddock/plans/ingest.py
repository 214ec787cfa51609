"""Ingestion of landed API responses and batch completeness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import complete_batches
from paddock.plans.feed import unique
from paddock.sources.readers import parse_payload
from paddock.sources.schemas import RESULT_RECORD

RESULT_ENDPOINT = "session_result"
DRIVER_REQUIRED = ["full_name", "name_acronym", "driver_number", "team_name",
                   "country_code"]
RECORD_FIELDS = [f.name for f in RESULT_RECORD.fields]


def classify_responses(responses: DataFrame,
                       endpoint: str = RESULT_ENDPOINT) -> DataFrame:
    """Each response of ``endpoint`` with its parsed records and whether it is usable.

    A response is good when its status is 200 and its body is valid JSON
    that is a list of objects or a single object holding ``driver_number``.
    ``records`` is the list of parsed records (empty for ``[]``) and
    ``reason`` says why a response gives no rows (null when it does).
    """
    r = responses.filter(F.col("endpoint") == endpoint)
    records = parse_payload("body", RESULT_RECORD, ("driver_number",))
    usable = F.filter("records", lambda x: x["driver_number"].isNotNull()
                      & x["session_key"].isNotNull())
    r = r.withColumn("records", records)
    good = (F.col("http_status") == 200) & F.col("records").isNotNull()
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("records").isNull()
                    & F.json_object_keys("body").isNotNull(),
                    F.lit("error_object"))
              .when(F.col("records").isNull(), F.lit("malformed_body"))
              .when(F.size("records") == 0, F.lit("empty"))
              .when(F.size(usable) == 0, F.lit("no_usable_record")))
    return r.select("response_id", "session_key", "fetched_at", "http_status",
                    good.alias("good"), "records",
                    reason.alias("reason"))


def _latest_good(classified: DataFrame) -> DataFrame:
    """Per session, the good response fetched last (ties: larger id)."""
    good = classified.filter("good")
    pick = F.max_by(F.struct(*[F.col(c) for c in good.columns]),
                    F.struct("fetched_at", "response_id"))
    return good.groupBy("session_key").agg(pick.alias("_r")).select("_r.*")


def ingest_session_results(responses: DataFrame) -> DataFrame:
    """Result rows from the latest good fetch of every session.

    Elements without ``driver_number`` or ``session_key`` are dropped; a
    missing field or JSON null gives null."""
    latest = _latest_good(classify_responses(responses))
    rows = latest.select("response_id", "fetched_at",
                         F.explode("records").alias("_rec"))
    out = rows.select(*[F.col(f"_rec.{c}").alias(c) for c in RECORD_FIELDS],
                      "response_id", "fetched_at")
    return out.filter(F.col("driver_number").isNotNull()
                      & F.col("session_key").isNotNull())


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no rows, with the reason: a bad status, an error
    object, a malformed body, an empty list, or a good fetch superseded by a
    later one of the same session."""
    classified = classify_responses(responses)
    latest = _latest_good(classified).select(
        "response_id", F.lit(True).alias("_latest"))
    marked = classified.join(latest, "response_id", "left")
    reason = F.coalesce(
        "reason", F.when(F.col("_latest").isNull(), F.lit("superseded")))
    return (marked.select("response_id", "session_key",
                          reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def complete_driver_batches(drivers: DataFrame,
                            required=DRIVER_REQUIRED) -> DataFrame:
    """Distinct driver entries of sessions where every required attribute
    has a value on at least one row."""
    return complete_batches(unique(drivers, "drivers"), "session_key",
                            list(required)).select(*drivers.columns)
