"""Table operators, ingestion and late rows on small tables built here.  All
rows are made up for the tests."""

import os
import shutil
import subprocess
import sys
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paddock import jobs, operators as op, streaming
from paddock.__main__ import main
from paddock.functions import exact_mean, exact_percentile
from paddock.operators import aggregates
from paddock.plans import curated, feed, ingest
from paddock.plans import weather as wx
from paddock.sources import readers, schemas, sinks

from tests.compare import diff, rows_of_spark


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def cars(spark):
    return spark.createDataFrame(
        [(44, "A", 1.5), (44, "A", 2.5), (1, "B", None), (7, None, float("nan"))],
        "car bigint, team string, t double")


def test_projection_and_missing_values(cars):
    assert op.select_columns(cars, ["t", "x"]).columns == ["t"]
    assert op.select_columns(cars, ["x", "t"], "null").columns == ["x", "t"]
    with pytest.raises(ValueError):
        op.select_columns(cars, ["x"], "error")
    assert op.drop_missing(cars, ["team", "t"]).count() == 2
    filled = op.fill_missing(cars, {"team": "none", "season": 2025})
    assert filled.where("team = 'none' and season = 2025").count() == 1
    assert op.union_batches() is None
    assert op.union_batches(cars, cars.drop("t")).count() == 8


def test_joins(spark, cars):
    names = spark.createDataFrame([(44, "Ann", "Z"), (9, "Bo", "Z")],
                                  "car bigint, name string, team string")
    assert op.join_using(cars, names, ["car"]).columns == [
        "car", "team", "t", "name"]
    assert op.enrich(cars, names, ["car"], ["name"]).where(
        "name is null").count() == 2
    looked = op.left_lookup(cars, names.select(
        F.col("car").alias("number"), "name"), "car", "number")
    assert looked.columns == ["car", "team", "t", "name"]
    a = spark.createDataFrame([(1, 2)], "k int, wins int")
    b = spark.createDataFrame([(2, 3)], "k int, podiums int")
    assert rows(op.outer_merge(a, b, ["k"])) == [(1, 2, 0), (2, 0, 3)]


def test_statistics_keep_every_decimal(spark):
    df = spark.createDataFrame([("a", 90.0004), ("a", 90.0004), ("b", 1e-9)],
                               "g string, x double")
    got = df.groupBy("g").agg(exact_mean("x").cast("double").alias("m"),
                              exact_percentile("x", 0.5).cast("double")
                              .alias("p"))
    assert rows(got) == [("a", 90.0004, 90.0004), ("b", 1e-9, 1e-9)]
    stats = rows(op.group_stats(df, ["g"], "x"))
    assert stats[0] == ("a", 2, 90.0004, 90.0004, 0.0, 90.0004, 90.0004)
    long = {r.column_name: r for r in op.describe(
        spark.createDataFrame([(1, 1.0), (2, None), (3, None), (10, None)],
                              "i bigint, x double"), ["i", "x"]).collect()}
    assert (long["i"].q25, long["i"].q50, long["i"].q75) == (1.75, 2.5, 4.75)
    assert long["i"].std == pytest.approx(4.0825, abs=1e-4)
    assert long["x"]["count"] == 1 and long["x"].std is None
    empty = op.describe(df.where("false"), ["x"]).first()
    assert empty["count"] == 0 and empty["mean"] is None


def test_comparisons_and_top_groups(cars):
    same = op.compare_columns(cars.withColumn("u", F.col("t")), "t", "u")
    assert tuple(same.first()) == (2, False)  # a null never agrees
    timed = op.normalize_nan(cars).where("t is not null")
    assert rows(op.gap_to_best(timed, ["car"], "t").select("gap_to_best")) == [
        (0.0,), (1.0,)]
    assert op.endpoint_change(timed, "t", "t").first().change == -1.0
    assert op.top_k_rows(timed, [F.desc("t")], 1).first().t == 2.5
    assert op.top_k_groups(cars, ["team"], F.count("*"), "n", 1).first().n == 2


BODIES = {
    "list": '\n [{"session_key": 1, "driver_number": 44, "position": 1.0}]',
    "object": '{"session_key": 2, "driver_number": 1, "position": null}',
    "no_car": '[{"detail": "x"}]', "null_car": '{"driver_number": null}',
    "numbers": "[1, 2]", "empty": "[]", "error": '{"detail": "busy"}',
    "page": "<html></html>", "cut": '[{"driver_number": 4'}


def test_responses_are_judged_by_their_structure(spark):
    table = spark.createDataFrame(
        [(i, "session_result", i, "", datetime(2025, 1, 1), 200, body)
         for i, body in enumerate(BODIES.values())], schemas.API_RESPONSES)
    got = ingest.ingest_session_results(table).select(
        "session_key", "driver_number", "position")
    assert rows(got) == [(1, 44, 1), (2, 1, None)]
    reasons = {list(BODIES)[r.response_id]: r.reason
               for r in ingest.quarantined_responses(table).collect()}
    assert reasons == {
        "no_car": "no_usable_record", "null_car": "no_usable_record",
        "numbers": "malformed_body", "empty": "empty", "error": "error_object",
        "page": "malformed_body", "cut": "malformed_body"}


def test_csv_comes_back_and_broken_lines_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "a bigint, t timestamp, x double, s string, l array<int>"
    own = [(9007199254740993, datetime(2025, 1, 1, 2, 3, 4, 567891), 0.1 + 0.2,
            'a "b", c', [1, None]), (None, None, None, None, []),
           (1, None, 1e-300, "x", None)]
    table = spark.createDataFrame(own, schema)
    sinks.write_csv(table, f"{folder}/t")
    # Made up: lines that lost fields or hold text where a number belongs.
    broken = ["broken,12", "x,,,,", "1,,,,,,7"]
    with open(f"{folder}/t/more.csv", "w") as out:
        out.write("\n".join(["a,t,x,s,l", "2.0,,,,", *broken]) + "\n")
    back = readers.read_csv(spark, f"{folder}/t", table.schema)
    good = back.where("broken_line is null").drop("broken_line")
    assert Counter(map(str, good.collect())) == Counter(map(str, spark
        .createDataFrame([*own, (2, None, None, None, None)], schema)
        .collect()))
    bad = back.where("broken_line is not null").collect()
    assert sorted(r.broken_line for r in bad) == sorted(broken)
    assert all(r[:5] == (None,) * 5 for r in bad)
    assert back.select("broken_line").where(
        "broken_line is not null").count() == 3


def test_failed_write_keeps_the_old_table(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    assert sinks.replace_table(spark.range(5), path)
    bad = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error(F.lit("made to fail")).cast("bigint")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.replace_table(bad, path)
    assert spark.read.parquet(path).count() == 5
    assert not sinks.replace_table(spark.range(0), path, skip_empty=True)
    # A table may be made from the one that it replaces.
    assert sinks.replace_table(spark.read.parquet(path).where("id > 1"), path)
    assert spark.read.parquet(path).count() == 3
    kept = [n for n in os.listdir(os.path.dirname(path)) if n != "t"]
    assert len(kept) == 1 and kept[0].startswith("t.replaced-")


def test_quartiles_by_rank_equal_percentiles(spark):
    values = [None, 1.0, 2.0, 3.0, 10.0] + [x / 7 % 3 for x in range(2000)]
    table = spark.createDataFrame([(x, 4.0, None) for x in values],
                                  "a double, b double, c double")
    got = {r.column_name: r for r in aggregates.describe(
        table, ["a", "b", "c"]).collect()}
    want = table.selectExpr(
        "count(a)", "avg(a)", "stddev(a)", "min(a)", "percentile(a, 0.25)",
        "percentile(a, 0.5)", "percentile(a, 0.75)", "max(a)").first()
    assert tuple(got["a"])[1:] == pytest.approx(tuple(want), abs=1e-9)
    assert tuple(got["b"])[1:] == (2005, 4, 0, 4, 4, 4, 4, 4)
    assert tuple(got["c"])[1:] == (0, *[None] * 7)


def test_stored_laps_need_no_exchange(spark, sf_tiny):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/laps"
    laps, positions, sessions = (readers.read_table(spark, sf_tiny, name)
                                 for name in ("laps", "positions", "sessions"))
    key = ["session_key", "driver_number"]
    sinks.replace_table(feed.by_year(laps, sessions), path,
                        partition_by=["year"], bucket_by=key)
    stored = sinks.read_buckets(spark, path, key, ["year"])
    ours = curated.laps_with_positions(stored, positions, sessions)
    assert not any(diff(rows_of_spark(ours), rows_of_spark(
        jobs.laps_with_positions(spark, sf_tiny))))
    plan = ours._jdf.queryExecution().executedPlan().toString()
    scan = next(x for x in plan.splitlines() if "lap_duration" in x
                and "FileScan" in x)
    assert "PartitionFilters: [" in scan and "dynamicpruning" in scan
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning" in x
                and "lap_number" in x], plan


def test_buckets_are_refreshed_for_changed_days_only(spark, sf_tiny):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/buckets"
    all_ = readers.read_table(spark, sf_tiny, "weather")
    sessions = readers.read_table(spark, sf_tiny, "sessions")

    def refreshed(weather):
        before = {d: os.stat(f"{path}/{d}").st_ino for d in os.listdir(path)
                  } if os.path.exists(path) else {}
        wx.refresh_buckets(weather, path)
        assert not any(diff(
            rows_of_spark(wx.stored_buckets(spark, path, sessions)),
            rows_of_spark(wx.weather_buckets(weather, sessions))))
        return {d for d in os.listdir(path) if d.startswith("day=")
                and os.stat(f"{path}/{d}").st_ino != before.get(d)}

    days = sorted({r[0] for r in all_.select(F.substring("date", 1, 10))
                   .distinct().collect()})
    late = all_.where(F.col("date").startswith(days[3]))
    first = refreshed(all_.where(~F.col("date").startswith(days[3])))
    assert len(first) > 3 and f"day={days[3]}" not in first
    assert refreshed(all_) == {f"day={days[3]}"}
    assert refreshed(all_) == set()
    # A day may lose its readings again.
    assert refreshed(all_.join(late, "date", "left_anti")) == {
        f"day={days[3]}"}


def test_sql_leaves_views_alone(spark, sf_tiny, sf_small):
    spark.range(3).createOrReplaceTempView("laps")
    spark.range(4).createOrReplaceTempView("own")
    query = "SELECT count(*) AS n, '{x}' AS x, (SELECT count(*) FROM own) AS o" \
            " FROM laps; "
    a, b = (jobs.sql_over_tables(spark, d, query) for d in (sf_tiny, sf_small))
    for found, folder in ((a, sf_tiny), (b, sf_small)):
        n = spark.read.parquet(f"{folder}/laps.parquet").count()
        assert tuple(found.first()) == (n, "{x}", 4)
    assert spark.table("laps").count() == 3
    assert {t.name for t in spark.catalog.listTables() if t.isTemporary} \
        >= {"laps", "own"}
    for name in ("laps", "own"):
        spark.catalog.dropTempView(name)


def test_result_files_are_loaded_once(spark):
    """The bodies are made up, some of them deliberately broken."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    car = '{"session_key": 1, "driver_number": %d, "position": 2, "points": 1.5}'
    bodies = {1: f"[{car % 4}, 7, {{}}, {car % 5}]", 2: car % 6, 3: "[]",
              4: f"[{car % 7}, {{", 5: "<html>", 6: '{"detail": "x"}',
              7: '[{"session_key": 1, "driver_number": null}]', 8: ""}

    def land(numbers):
        for i in numbers:
            with open(f"{folder}/{i}.json", "w") as out:
                out.write(bodies[i])
        return sorted((r.response_id, r.record, r.driver_number, r.points)
                      for r in streaming.load_result_files(
                          spark, folder).collect())
    first = [(1, 1, 4, 1.5), (1, 4, 5, 1.5)]
    assert land([1, 4, 5]) == first
    assert land([]) == first
    assert land([2, 3, 6, 7, 8]) == [*first, (2, 1, 6, 1.5)]


def test_sql_sees_every_table(spark, sf_tiny):
    one = jobs.sql_over_tables(spark, sf_tiny).first()
    assert one.total == spark.read.parquet(f"{sf_tiny}/laps.parquet").count()
    clean = jobs.sql_over_tables(spark, sf_tiny, """
        WITH n AS (SELECT session_key, count(*) AS laps FROM laps_clean GROUP BY 1)
        SELECT sum(laps) AS laps FROM n JOIN sessions USING (session_key)""")
    assert clean.first().laps == jobs.clean_laps(spark, sf_tiny).count()


def test_streams_lose_nothing_when_sessions_land_last(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("positions", "weather"):
        shutil.copy(f"{sf_tiny}/{name}.parquet", folder)
    sessions = spark.read.parquet(f"{sf_tiny}/sessions.parquet")
    pairs = [(streaming.final_positions_stream, jobs.final_positions),
             (streaming.weather_buckets_stream, jobs.weather_buckets)]
    sessions.where("session_name <> 'Race'").write.parquet(
        f"{folder}/sessions.parquet")
    before = [stream(spark, folder).count() for stream, _ in pairs]
    sessions.where("session_name = 'Race'").write.mode("append").parquet(
        f"{folder}/sessions.parquet")
    for (stream, batch), n in zip(pairs, before):
        ours = stream(spark, folder)
        assert ours.count() > n
        assert not any(diff(rows_of_spark(ours),
                            rows_of_spark(batch(spark, sf_tiny))))


def test_results_can_be_ingested_twice_without_settings(sf_tiny):
    """A fresh process with a plain configuration."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    code = ("import sys; from paddock import pipeline; "
            "from paddock.session import build_session; "
            "s = build_session(master='local[2]', conf={"
            "'spark.sql.warehouse.dir': sys.argv[2] + '/warehouse'}); "
            "[pipeline.ingest_results(s, *sys.argv[1:]) for _ in range(2)]")
    env = {**os.environ, "SPARK_CONF_DIR": folder}
    subprocess.run([sys.executable, "-c", code, sf_tiny, folder], env=env,
                   check=True, timeout=300,
                   cwd=os.path.dirname(os.path.dirname(__file__)))


def test_settings_reach_the_queries(spark, sf_tiny, sf_small, monkeypatch):
    years = {r.year for r in jobs.session_calendar(
        spark, sf_tiny, years=[2024]).collect()}
    assert years == {2024}
    assert jobs.top_teams_by_wins(spark, sf_small, k=1).count() == 1
    assert "y2023" not in "".join(jobs.strategy_matrix(
        spark, sf_tiny, [2024]).columns)
    asked = {}
    monkeypatch.setattr(jobs, "circuit_sessions", lambda s, d, **settings: (
        asked.update(settings), spark.range(1))[1])
    main(["circuit_sessions", sf_tiny, "--set", "names=Race", "--set",
          "year_max=2024", "--set", "location=Porto Sereno"])
    assert asked == {"names": ["Race"], "year_max": 2024,
                     "location": "Porto Sereno"}
    found = feed.sessions_where(readers.read_table(
        spark, sf_tiny, "sessions"), names="Race", years=2024)
    assert found.count() > 0
