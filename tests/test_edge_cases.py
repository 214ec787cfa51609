"""Hand-computed cases on small tables built here, including odd rows
(nulls, NaN, copies, ties).  All names and values are made up for the
tests."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from paddock.functions import (
    exact_mean, lap_time_label, gap_label, round_half_even, round_half_up,
)
from paddock.operators import (
    collapse_tail, complete_batches, describe, last_non_null, latest_row,
    rank_with_ties, resample_mean,
)
from paddock.plans import championship, curated, laps, pits, tyres
from paddock.plans.ingest import ingest_session_results, quarantined_responses
from paddock.sources import schemas
from paddock.sources.readers import expand_payloads


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rounding_conventions(spark):
    df = spark.createDataFrame([(0.25, 1.015, 2.25)], "a double, b double, c double")
    r = df.select(round_half_even("a", 1).alias("e"),
                  round_half_up("a", 1).alias("u"),
                  round_half_even("b", 2).alias("e2"),
                  round_half_up("c", 1).alias("u2")).first()
    assert (r.e, r.u, r.e2, r.u2) == (0.2, 0.3, 1.02, 2.3)


def test_exact_mean_half_even_on_decimals(spark):
    # 20.1 and 20.2 average to exactly 20.15, which rounds to 20.2 (even).
    df = spark.createDataFrame([(20.1,), (20.2,)], "x double")
    from paddock.functions import rounded
    r = df.agg(rounded(exact_mean("x"), 1, True).alias("m")).first()
    assert r.m == 20.2


def test_describe_quartiles_and_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    s = describe(df, ["x"], long_form=False).first()
    assert (s["count"], s["q25"], s["q50"], s["q75"], s["mean"]) == (4, 1.75, 2.5, 4.75, 4.0)
    assert abs(s["std"] - 4.0825) < 1e-4
    one = describe(spark.createDataFrame([(5.0,)], "x double"), ["x"],
                   long_form=False).first()
    assert one["std"] is None


def test_last_non_null_and_latest_row(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (1, 3, None)],
                               "k int, t int, p int")
    a = df.groupBy("k").agg(last_non_null("p", "t").alias("p")).first()
    assert a.p == 3
    w = latest_row(df, ["k"], ["t"]).first()
    assert w.p is None and w.t == 3


def test_final_position_tie_rules(spark):
    sessions = spark.createDataFrame(
        [(1, 10, "Race", "Race", 2024)],
        "session_key bigint, meeting_key bigint, session_name string, "
        "session_type string, year bigint")
    pos = spark.createDataFrame([
        (10, 1, 7, "2024-01-01T10:00:00+00:00", 3),
        (10, 1, 7, "2024-01-01T10:05:00.5+00:00", 5),
        (10, 1, 7, "2024-01-01T10:05:00.500000+00:00", None),   # same instant: null wins
        (10, 1, 8, "2024-01-01T10:05:00+00:00", 2),
        (10, 1, 8, "2024-01-01T10:05:00+00:00", 4),              # same instant: largest
        (10, 1, 8, "2024-01-01T09:00:00+00:00", 1),              # late but earlier
        (10, 1, 9, "not a date", 1),                             # ignored
    ], "meeting_key bigint, session_key bigint, driver_number bigint, "
       "date string, position bigint")
    got = _rows(curated.final_positions(pos, sessions), "driver_number",
                "position", "driver_session_key")
    assert got == [(7, None, "7_1"), (8, 4, "8_1")]


def test_championship_scoring(spark):
    lwp = spark.createDataFrame([
        (2024, 1, 44, 1, 1, "Race"), (2024, 2, 44, 1, 10, "Race"),
        (2024, 3, 44, 1, 11, "Race"), (2024, 1, 7, 1, None, "Race"),
        (2024, 1, 7, 2, None, "Race"), (2024, 9, 44, 1, 1, "Qualifying"),
    ], "year bigint, session_key bigint, driver_number bigint, "
       "lap_number bigint, position bigint, session_type string")
    got = _rows(championship.championship_standings(lwp), "driver_number",
                "points")
    assert got == [(7, 0), (44, 26)]


def test_stop_meets_only_the_next_stint(spark):
    sessions = spark.createDataFrame(
        [(1, 10, "Race", "Race", 2024)],
        "session_key bigint, meeting_key bigint, session_name string, "
        "session_type string, year bigint")
    stints = spark.createDataFrame([
        (10, 1, 5, 1, 1, 20, "MEDIUM", 0), (10, 1, 5, 2, 21, 36, "HARD", 0),
        (10, 1, 5, 3, 37, 50, "SOFT", 0), (10, 1, 5, 3, 37, 50, "SOFT", 0),
    ], schemas.STINTS)
    pit = spark.createDataFrame([
        (10, 1, 5, 20, "2024-01-01T10:00:00+00:00", 24.0, 24.0),
        (10, 1, 5, 35, "2024-01-01T11:00:00+00:00", 25.0, None),
    ], schemas.PIT)
    drivers = spark.createDataFrame([], schemas.DRIVERS)
    got = curated.pit_with_compound(pit, stints, drivers, sessions).collect()
    assert [(r.lap_number, r.compound, r.stint_number) for r in got] == [
        (20, "HARD", 2)]


def test_clean_lap_rule(spark):
    base = dict(meeting_key=1, session_key=1, driver_number=1,
                date_start=None, duration_sector_1=30.0,
                duration_sector_2=30.0, duration_sector_3=30.0,
                i1_speed=200.0, i2_speed=210.0, is_pit_out_lap=False,
                lap_duration=90.0, segments_sector_1=None,
                segments_sector_2=[2049, None], segments_sector_3=[],
                st_speed=300.0)
    rows = []
    for n, change in enumerate([{}, {"duration_sector_2": math.nan},
                                {"is_pit_out_lap": None},
                                {"st_speed": None}, {"i2_speed": None}]):
        r = dict(base, lap_number=n + 1, **change)
        rows.append(tuple(r[f] for f in schemas.LAPS.fieldNames()))
    rows.append(rows[0])  # an exact copy
    df = spark.createDataFrame(rows, schemas.LAPS)
    kept = sorted(r.lap_number for r in laps.clean_laps(df).collect())
    assert kept == [1, 5]
    again = sorted(r.lap_number for r in laps.clean_laps(laps.clean_laps(df)).collect())
    assert again == kept


def test_driver_pace_threshold(spark):
    rows = [(1, float(90 + i % 3)) for i in range(20)] + \
           [(2, 91.0) for _ in range(21)]
    df = spark.createDataFrame(rows, "driver_number bigint, lap_duration double")
    got = [r.driver_number for r in laps.driver_pace(df, more_than=20).collect()]
    assert got == [2]


def test_team_consistency_and_null_team(spark):
    df = spark.createDataFrame(
        [("A", 24.0), ("A", 25.0), ("A", 38.8), ("B", 20.0), ("B", 21.0),
         (None, 22.0), (None, 23.0), (None, 24.0)],
        "team_name string, pit_duration double")
    got = {r.team_name: r for r in pits.team_consistency(df).collect()}
    assert set(got) == {"A", None}
    assert got["A"].median_s == 25.0 and got["A"].worst_vs_median_gap == 13.8
    by_team = [r.team_name for r in pits.pit_by_team(df).collect()]
    assert None not in by_team


def test_rank_with_ties_keeps_ties(spark):
    df = spark.createDataFrame([(1, 3), (1, 3), (1, 2)], "y int, s int")
    got = rank_with_ties(df, ["y"], F.desc("s"), "rank", 2).collect()
    assert sorted(r["rank"] for r in got) == [1, 1]


def test_strategy_counts_and_dominance(spark):
    stints = spark.createDataFrame([
        (2024, 1, 5, 1, 1, 10, "MEDIUM", 10, "A", "Ann", "T"),
        (2024, 1, 5, 2, 11, 20, None, 10, "A", "Ann", "T"),
        (2024, 1, 5, 3, 21, 30, "HARD", 10, "A", "Ann", "T"),
        (2024, 1, 6, 1, 1, 30, "SOFT", 30, "B", "Bob", "T"),
        (2024, 1, 7, 1, 1, 10, "SOFT", 10, "C", "Cy", "T"),
        (2024, 1, 7, 3, 21, 30, "HARD", 10, "C", "Cy", "T"),
    ], "year bigint, session_key bigint, driver_number bigint, "
       "stint_number bigint, lap_start bigint, lap_end bigint, "
       "compound string, stint_length bigint, name_acronym string, "
       "full_name string, team_name string")
    counts = _rows(tyres.strategy_counts(stints), "strategy", "stops", "drivers")
    assert counts == [("MEDIUM → HARD", 2, 1), ("SOFT → HARD", 1, 1)]
    per_car = _rows(tyres.most_stops(stints), "driver_number", "pit_stops", "rank")
    assert per_car == [(5, 2, 1), (7, 2, 1)]
    totals = spark.createDataFrame(
        [(2024, "MEDIUM → HARD", 1, 6), (2024, "SOFT → HARD", 1, 2),
         (2024, "X", 1, 1), (2024, "Y", 1, 1), (2024, "Z", 1, 1)],
        "year bigint, strategy string, stops bigint, drivers bigint")
    dom = tyres.strategy_dominance(totals).collect()
    assert [(r.strategy, r.total) for r in dom] == [
        ("MEDIUM → HARD", 6), ("SOFT → HARD", 2),
        ("Other (one-off strategies)", 3)]
    assert dom[0].ratio == 3.0 and dom[0].denominator == "SOFT → HARD"


def test_collapse_tail_absent_when_nothing_merges(spark):
    df = spark.createDataFrame([("a", 2), ("b", 3)], "s string, n bigint")
    assert collapse_tail(df, "s", "n", "Other").count() == 2


def test_buckets_left_closed(spark):
    df = spark.createDataFrame([
        (1, datetime(2024, 1, 1, 13, 4, 59), 1.0),
        (1, datetime(2024, 1, 1, 13, 5, 0), 2.0),
        (1, datetime(2024, 1, 1, 13, 16, 0), 2.0),
    ], "session_key bigint, date timestamp, v double")
    got = sorted(r.date.minute for r in
                 resample_mean(df, "date", ["session_key"], ["v"]).collect())
    assert got == [0, 5, 15]


def test_labels(spark):
    df = spark.createDataFrame([(80.901, 0.1234), (65.0, 0.0)], "t double, g double")
    got = df.select(lap_time_label("t").alias("l"), gap_label("g").alias("g")).collect()
    assert [(r.l, r.g) for r in got] == [("1:20.901", "+0.123s"), ("1:05.000", "+0.000s")]


def test_expand_payloads(spark):
    df = spark.createDataFrame([(1, '[{"a":1},{"a":2}]'), (2, '{"a":3}'),
                                (3, "[]"), (4, "junk"), (5, '[{"a":')],
                               "id int, body string")
    out = expand_payloads(df, "body", schemas.T.StructType(
        [schemas.T.StructField("a", schemas.T.LongType())]), required=("a",))
    assert sorted(r.a for r in out.collect()) == [1, 2, 3]


def test_ingest_latest_good_fetch(spark):
    rec = '{"meeting_key": 1, "session_key": 9, "driver_number": %d, "position": %s, "number_of_laps": 50, "points": 0.0, "dnf": false, "dns": false, "dsq": false}'
    ts = datetime(2024, 1, 1)
    later = datetime(2024, 1, 2)
    responses = spark.createDataFrame([
        (1, "session_result", 9, "u", ts, 200, "[" + rec % (1, "1") + "]"),
        (2, "session_result", 9, "u", later, 200, "[" + rec % (2, "null") + "," + rec % (3, "2") + "]"),
        (3, "session_result", 8, "u", later, 429, '{"detail": "slow down"}'),
        (4, "session_result", 7, "u", later, 200, "<html>oops</html>"),
        (5, "session_result", 6, "u", later, 200, rec % (4, "3")),
    ], schemas.API_RESPONSES)
    got = _rows(ingest_session_results(responses), "driver_number", "position", "response_id")
    assert got == [(2, None, 2), (3, 2, 2), (4, 3, 5)]
    reasons = dict(_rows(quarantined_responses(responses), "response_id", "reason"))
    assert reasons == {1: "superseded", 3: "http_status", 4: "malformed_body"}


def test_complete_batches(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", "x"), (2, "c", None),
                                (2, "d", None)], "s int, name string, team string")
    got = _rows(complete_batches(df, "s", ["name", "team"]), "s", "name")
    assert got == [(1, "a"), (1, "b")]


def test_roster_skips_incomplete_first_race(spark):
    sessions = spark.createDataFrame([
        (1, 10, "Race", "Race", 2024, datetime(2024, 3, 1)),
        (2, 11, "Race", "Race", 2024, datetime(2024, 4, 1)),
        (3, 12, "Race", "Race", 2025, datetime(2025, 3, 1)),
    ], "session_key bigint, meeting_key bigint, session_name string, "
       "session_type string, year bigint, date_start timestamp")
    drivers = spark.createDataFrame([
        (10, 1, 7, "B", "Kim RAE", None, None, "RAE", "Team ", None, None),
        (10, 1, 8, "B", "Lee OX", None, None, "OXX", "Team", None, "FIN"),
        (12, 3, 7, "B", "Kim RAE", None, None, "RAE", "Team", None, None),
    ], schemas.DRIVERS)
    got = _rows(championship.season_roster(drivers, sessions), "year", "number", "team", "country")
    assert got == [(2024, 7, "Team", None), (2024, 8, "Team", "FIN")]
