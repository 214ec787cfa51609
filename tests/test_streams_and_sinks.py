"""Streams end equal to their batch counterparts and survive a rerun; the
pipeline writes its tables and exports; merges are idempotent."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock import jobs, pipeline, streaming
from paddock.sources import read_table
from paddock.sources.sinks import merge_into, read_merged
from paddock.streaming import streams

from tests.compare import diff, rows_of_spark


def _same(a, b):
    extra, missing = diff(rows_of_spark(a), rows_of_spark(b))
    assert not extra and not missing, (extra, missing)


def test_streams_match_batch_and_rerun(spark, sf_tiny):
    pairs = [(streaming.clean_laps_stream, jobs.clean_laps),
             (streaming.final_positions_stream, jobs.final_positions),
             (streaming.weather_buckets_stream, jobs.weather_buckets)]
    for stream_fn, batch_fn in pairs:
        first = rows_of_spark(stream_fn(spark, sf_tiny))
        _same(stream_fn(spark, sf_tiny), batch_fn(spark, sf_tiny))
        # A second run resumes from the checkpoint and changes nothing.
        assert sorted(map(str, rows_of_spark(stream_fn(spark, sf_tiny)))) == \
            sorted(map(str, first))


def test_merge_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    a = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0)], "s bigint, k bigint, v double")
    b = spark.createDataFrame([(1, 2, 25.0), (2, 1, 5.0)], "s bigint, k bigint, v double")
    merge_into(a, out, ["s", "k"], bucket_by=["s"], buckets=4)
    merge_into(b, out, ["s", "k"], bucket_by=["s"], buckets=4)
    merge_into(b, out, ["s", "k"], bucket_by=["s"], buckets=4)
    got = sorted(tuple(r) for r in read_merged(spark, out).select("s", "k", "v").collect())
    assert got == [(1, 1, 10.0), (1, 2, 25.0), (2, 1, 5.0)]


def test_pipeline_writes_outputs(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipeline.run_all(spark, sf_tiny, out)
    for sub in ["tables/session_calendar", "tables/clean_laps",
                "tables/weather_buckets", "tables/laps_with_positions",
                "tables/session_results", "exports/championship_standings",
                "exports/lap_table", "exports/session_drivers",
                "exports/metric_selector"]:
        assert os.path.isdir(os.path.join(out, sub)), sub
    ingested = rows_of_spark(read_merged(spark, out + "/tables/session_results")
                             .drop("response_id", "fetched_at"))
    pipeline.ingest_results(spark, sf_tiny, out)
    again = rows_of_spark(read_merged(spark, out + "/tables/session_results")
                          .drop("response_id", "fetched_at"))
    assert sorted(map(str, ingested)) == sorted(map(str, again))
    lap_csv = spark.read.csv(out + "/exports/lap_table", header=True)
    assert lap_csv.count() == jobs.lap_table(spark, sf_tiny).count()


def test_merged_batches_give_the_same_tables(spark, sf_tiny):
    """Rows land in five files; every two batches are merged, one merge was
    stopped halfway."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sessions = read_table(spark, sf_tiny, "sessions")
    for i in range(5):
        for name in ("laps", "positions", "weather"):
            read_table(spark, sf_tiny, name).where(F.pmod(F.xxhash64(
                "session_key", "meeting_key", F.monotonically_increasing_id()),
                F.lit(5)) == i).coalesce(1).write.mode("append").parquet(
                f"{folder}/{name}.parquet")
        for name, start, tables in (
                ("laps", streaming.start_clean_laps, ["t"]),
                ("positions", streaming.start_final_positions, ["t"]),
                ("weather", streaming.start_weather_buckets, ["t", "r"])):
            start(spark, folder, *[f"{folder}/{name}-{t}" for t in tables],
                  f"{folder}/{name}-c", merge_every=2).awaitTermination()
    os.makedirs(f"{folder}/laps-t-merged/upto=4")   # not complete
    pairs = [
        (streams.read_laps(spark, f"{folder}/laps-t"), jobs.clean_laps),
        (streams.read_positions(spark, f"{folder}/positions-t", sessions),
         jobs.final_positions),
        (streams.read_buckets(spark, f"{folder}/weather-t", sessions),
         jobs.weather_buckets)]
    for ours, batch in pairs:
        _same(ours, batch(spark, sf_tiny))
        read = {f.partition("-t")[2].split("/part")[0]
                for f in ours.inputFiles() if "-t" in f}
        assert read == {"-merged/upto=3", "/epoch=4"}
