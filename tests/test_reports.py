"""Reports over several tables on small hand-made feeds.  All names and values
are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from paddock.operators import join_latest
from paddock.plans import championship, laps, reports, tyres
from paddock.sources import schemas

SESSIONS = ("session_key bigint, session_name string, year bigint, "
            "location string")


def _laps(spark, rows):
    """Clean laps of the given session, car, lap number and time."""
    return spark.createDataFrame(
        rows, "session_key bigint, driver_number bigint, lap_number bigint, "
        "lap_duration double").withColumns(
            {c: F.lit(30.0) for c in laps.CLEAN_REQUIRED
             if c != "lap_duration"} | {"is_pit_out_lap": F.lit(False)})


def _drivers(spark, rows):
    return spark.createDataFrame(rows, "session_key bigint, "
                                 "driver_number bigint, team_name string")


def test_join_latest(spark):
    def at(minute):
        return None if minute is None else datetime(2024, 1, 1, 12, minute)

    left = spark.createDataFrame(
        [(1, 1, at(0)), (1, 2, at(5)), (1, 3, at(9)), (1, 4, None),
         (2, 5, at(9)), (None, 6, at(9))], "k int, id int, t timestamp")
    right = spark.createDataFrame(
        [(1, at(1), 10), (1, at(5), 20), (1, at(5), 30), (1, at(8), None),
         (1, None, 99)], "k int, at timestamp, v int")
    got = {r.id: r.v for r in join_latest(left, right, ["k"], "t", "at", ["v"],
                                          ties=["v"]).collect()}
    # The row at 12:08 has a null value, which is kept.
    assert got == {1: None, 2: 30, 3: None, 4: None, 5: None, 6: None}
    assert join_latest(left.limit(0), right, ["k"], "t", "at", ["v"]).count() == 0


def test_coverage_counts_a_corrected_lap_as_a_row(spark):
    times = [(1, 1, 1, 90.0), (1, 1, 1, 90.0), (1, 1, 1, 89.5)]
    sessions = spark.createDataFrame([(1, "Race", 2024, "Here")], SESSIONS)
    rows = reports.feed_coverage(sessions, {
        "drivers": _drivers(spark, [(1, 1, "Red")]),
        "laps": _laps(spark, times)}).where("feed = 'laps'").collect()
    assert [(r.n_rows, r.copies) for r in rows] == [(2, 1)]


def test_coverage_keeps_no_whole_file_in_memory(spark):
    sessions = spark.createDataFrame([(1, "Race", 2024, "Here")], SESSIONS)
    rows = reports.feed_coverage(sessions, {
        "drivers": _drivers(spark, [(1, 1, "Red")]),
        "laps": _laps(spark, [(1, 1, 1, 90.0)])})
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Below the union, the plan only reads: rows are counted in small parts.
    counting, reading = plan.split("Union", 1)
    assert "Aggregate" in counting and "Aggregate" not in reading
    assert "REPARTITION_BY_NUM" in counting


def test_degradation_separates_cars_from_tyres(spark):
    # Car 2 is slower from the start; both lose 0.1 s per lap of age.
    times = [(1, car, n, base + 0.1 * n) for car, base in ((1, 90.0), (2, 92.0))
             for n in range(1, 6)]
    stints = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 5, "HARD", 0), (1, 1, 2, 1, 1, 5, "HARD", 7),
         (1, 1, 2, 2, None, 5, "SOFT", 0)], schemas.STINTS)
    sessions = spark.createDataFrame([(1, "Race", 2024, "Here")], SESSIONS)
    rows = tyres.tyre_degradation(
        _laps(spark, times + times[:1]), stints,
        sessions).collect()
    assert [(r.compound, r.stints, r.laps) for r in rows] == [("HARD", 2, 8)]
    assert abs(rows[0].loss_per_lap - 0.1) < 1e-9
    single = tyres.tyre_degradation(_laps(spark, times[:1]), stints,
                                    sessions).first()
    assert single.laps == 1 and single.loss_per_lap is None


def test_three_team_mates_and_equal_laps(spark):
    sessions = spark.createDataFrame([(1, "Qualifying", 2024, "Here")],
                                     SESSIONS)
    drivers = _drivers(spark, [(1, 4, "Red "), (1, 5, "Red"), (1, 6, "Red"),
                               (1, 7, None), (1, 8, None), (1, 9, "Blue")])
    best = _laps(spark, [(1, 4, 1, 80.0), (1, 5, 1, 80.0), (1, 6, 1, 79.5),
                         (1, 7, 1, 70.0), (1, 8, 1, 70.0), (1, 9, 1, 70.0)])
    got = sorted(tuple(r) for r in laps.teammate_gaps(
        best, drivers, sessions).collect())
    assert got == [(2024, "Red", 4, 5, 1, 0, 0, 0.0),
                   (2024, "Red", 4, 6, 1, 0, 1, 0.5),
                   (2024, "Red", 5, 6, 1, 0, 1, 0.5)]


def test_coverage_shows_data_without_session(spark):
    sessions = spark.createDataFrame([(1, "Race", 2024, "Here")], SESSIONS)
    feeds = {
        "drivers": _drivers(spark, [(2, 4, "Red"), (2, 4, "Red"), (2, 5, "Red")]),
        "pit": spark.createDataFrame(
            [(2, 4, None), (2, 4, None), (2, 4, 1.5), (2, 9, 1.0)],
            "session_key bigint, driver_number bigint, pit_duration double"),
        "weather": spark.createDataFrame([(2, "noon")],
                                         "session_key bigint, date string")}
    got = {(r.session_key, r.feed): (r.session_name, r.n_rows, r.copies,
                                     r.missing_cars)
           for r in reports.feed_coverage(sessions, feeds).collect()}
    assert got == {
        (1, "drivers"): ("Race", 0, 0, 0), (1, "pit"): ("Race", 0, 0, 0),
        (1, "weather"): ("Race", 0, 0, None), (2, "drivers"): (None, 2, 1, 0),
        (2, "pit"): (None, 3, 1, 1), (2, "weather"): (None, 1, 0, None)}


def test_points_side_by_side(spark):
    sessions = spark.createDataFrame(
        [(1, "Sprint", 2024, "Here"), (2, "Race", 2024, "Here"),
         (3, "Qualifying", 2024, "Here")], SESSIONS)
    driven = _laps(spark, [(2, 4, 1, 80.0), (2, 5, 1, 80.0)])
    positions = spark.createDataFrame(
        [(2, 4, "2024-01-01T10:00:00+00:00", 1),
         (2, 5, "2024-01-01T10:00:00+00:00", 2)],
        "session_key bigint, driver_number bigint, date string, position bigint")
    results = spark.createDataFrame(
        [(1, 4, 8.0), (2, 4, 25.0), (2, 4, 25.0), (2, 5, 15.0), (3, 6, 9.0)],
        "session_key bigint, driver_number bigint, points double")
    standings = spark.createDataFrame(
        [(2, 4, 33.0, 1), (2, 7, None, 3)], "session_key bigint, "
        "driver_number bigint, points_current double, position_current bigint")
    got = [tuple(r) for r in championship.points_reconciliation(
        driven, positions, sessions, results, standings).collect()]
    assert got == [(2024, 4, 25.0, 25.0, 8.0, 33.0, 0.0, 0.0, True),
                   (2024, 5, 18.0, 15.0, 0.0, None, -3.0, None, False),
                   (2024, 7, 0.0, 0.0, 0.0, None, 0.0, None, False)]
