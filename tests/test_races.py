"""Races lap by lap, title races, careers and conflicting feeds on small
hand-made tables.  All names and values are made up for the tests."""

from datetime import datetime, timedelta

from paddock.plans import championship, races, reports
from paddock.sources import schemas

NAN = float("nan")


def at(seconds):
    return datetime(2024, 5, 1, 12) + timedelta(seconds=seconds)


def table(spark, name, rows):
    """Rows given as dicts; absent fields are null."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame(
        [tuple(r.get(f) for f in schema.names) for r in rows], schema)


def sessions(spark, *rows):
    return table(spark, "sessions", [
        {"session_key": k, "session_name": name, "year": year,
         "date_start": at(k)} for k, name, year in rows])


def laps(spark, rows):
    return table(spark, "laps", [
        {"session_key": s, "driver_number": d, "lap_number": n,
         "date_start": None if t is None else at(t), "lap_duration": x}
        for s, d, n, t, x in rows])


def test_laps_end_with_the_next_or_after_their_own_time(spark):
    rows = [
        (1, 4, 1, 0, 90.0), (1, 4, 2, 91, 80.25),     # the next start counts
        (1, 5, 1, 0, 91.0), (1, 5, 3, 200, None),     # no lap 2
        (1, 6, 1, 0, NAN), (1, 6, 2, None, 80.0),     # no end at all
        (1, 7, 1, 0, 95.0), (1, 7, 2, 95, 70.0)]
    got = {(r.driver_number, r.lap_number):
           (r.lap_end, r.position, r.gap_to_leader, r.gap_ahead)
           for r in races.race_trace(laps(spark, rows + rows[:2]), sessions(
               spark, (1, "Race", 2024), (2, "Sprint", 2024))).collect()}
    none = (None, None, None, None)
    assert got == {
        (4, 1): (at(91), 1, 0.0, None), (5, 1): (at(91), 2, 0.0, 0.0),
        (7, 1): (at(95), 3, 4.0, 4.0), (6, 1): none,
        (7, 2): (at(165), 1, 0.0, None), (4, 2): (at(171.25), 2, 6.25, 6.25),
        (6, 2): none, (5, 3): none}


def test_passes_add_up_to_places_gained(spark):
    order = {1: [4, 5, 6, 7], 2: [7, 4, 5, 6], 3: [7, 5, 4], 5: [4, 7, 5]}
    trace = spark.createDataFrame(
        [(1, car, lap, place) for lap, cars in order.items()
         for place, car in enumerate(cars, 1)] + [(1, 6, 3, None)],
        "session_key long, driver_number long, lap_number long, position long")
    pit = table(spark, "pit", [
        {"session_key": 1, "driver_number": d, "lap_number": n}
        for d, n in ((5, 1), (5, 1), (4, 4), (7, 9))])
    got = sorted(tuple(r) for r in races.overtakes(trace, pit).collect())
    # Car 7 passes three at once.  Nobody has a place on lap 4.
    assert got == [(1, 2, 7, 4, False), (1, 2, 7, 5, True),
                   (1, 2, 7, 6, False), (1, 3, 5, 4, False)]
    assert races.overtakes(trace, pit.limit(0)).where("through_pits") \
        .count() == 0


def test_slow_stretches_need_the_whole_field(spark):
    slow = {3: 130.0, 4: 140.0, 7: 108.0, 9: 130.0}
    rows = [(1, car, lap, None, slow.get(lap, 90.0)) for car in (4, 5, 6)
            for lap in range(1, 11) if lap != 8]
    rows[0] = (1, 4, 1, None, 500.0)            # one car alone
    rows += [(1, 7, 8, None, NAN), (2, 4, 1, None, 90.0)]
    found = races.safety_car_periods(laps(spark, rows + rows[5:9]), sessions(
        spark, (1, "Race", 2024), (2, "Race", 2024))).collect()
    # Lap 7 takes exactly 1.2 times as long, which is not more.
    assert sorted((r.session_key, r.first_lap, r.last_lap,
                   round(r.slowdown, 9)) for r in found) == [
        (1, 3, 4, 1.5), (1, 9, 9, round(130 / 90, 9))]


def test_title_stays_open_while_points_are_left(spark):
    results = table(spark, "session_result", [
        {"session_key": s, "driver_number": d, "points": p}
        for s, d, p in ((1, 4, 25.0), (1, 4, 25.0), (1, 5, 0.0), (2, 4, 8.0),
                        (3, 5, 25.0), (3, 6, 8.0), (9, 4, 99.0))])
    table_ = championship.title_race(results, sessions(
        spark, (1, "Race", 2024), (2, "Sprint", 2024), (3, "Race", 2024),
        (4, "Race", 2024), (9, "Practice 1", 2024)))
    got = sorted((r.round, r.driver_number, r.points, r.position, r.gap,
                  r.can_win) for r in table_.collect())
    # Session 4 has no results yet and is no round.
    assert got == [
        (1, 4, 25.0, 1, 0.0, True), (1, 5, 0.0, 2, 25.0, True),
        (1, 6, 0.0, 2, 25.0, True),
        (2, 4, 33.0, 1, 0.0, True), (2, 5, 0.0, 2, 33.0, False),
        (2, 6, 0.0, 2, 33.0, False),
        (3, 4, 33.0, 1, 0.0, True), (3, 5, 25.0, 2, 8.0, False),
        (3, 6, 8.0, 3, 25.0, False)]


def test_spells_end_with_the_team_only(spark):
    entries = [(1, 4, "Ana BERG", "Red"), (2, 9, "ana berg ", "Red "),
               (3, 4, "Ana BERG", None), (4, 4, "Ana BERG", "Blue"),
               (5, 4, "Ana BERG", "Red"), (5, 4, "Ana BERG", "Red"),
               (5, 7, None, "Red")]
    drivers = table(spark, "drivers", [
        {"session_key": s, "driver_number": d, "full_name": n, "team_name": t}
        for s, d, n, t in entries])
    got = sorted(tuple(r) for r in championship.driver_team_history(
        drivers, sessions(spark, *[(k, "Race", 2020 + k)
                                   for k in range(1, 6)])).collect())
    assert got == [("ana berg", 1, "Red", at(1), at(4), 2),
                   ("ana berg", 2, "Blue", at(4), at(5), 1),
                   ("ana berg", 3, "Red", at(5), None, 1)]


def test_conflicts_show_both_values(spark):
    def rows(name, *found):
        return table(spark, name, [{"session_key": 1, "driver_number": 4} | r
                                   for r in found])

    when = "2024-05-01T12:00:00+00:00"
    stints = [{"stint_number": 1, "lap_start": 1, "lap_end": 10},
              {"stint_number": 2, "lap_start": 11, "lap_end": 20},
              {"stint_number": 3, "lap_start": 21, "lap_end": 29}]
    args = [rows("session_result", {"number_of_laps": 31, "position": 2,
                                    "points": 18.0}),
            rows("laps", {"lap_number": 30}, {"lap_number": 3}),
            rows("positions", {"date": when, "position": 3}),
            rows("stints", *stints),
            rows("pit", {"lap_number": 10}, {"lap_number": 15},
                 {"lap_number": 15, "driver_number": 5}),
            rows("championship_drivers", {"points_start": 10.1,
                                          "points_current": 28.1}),
            sessions(spark, (1, "Race", 2024))]
    got = sorted((r["check"], r.driver_number, r.a, r.b)
                 for r in reports.feed_conflicts(*args).collect())
    # Lap 16 is as near to 11 as to 21; the points agree.
    assert got == [("finish", 4, 2.0, 3.0), ("laps", 4, 31.0, 30.0),
                   ("stints", 4, 30.0, 29.0), ("stop", 4, 16.0, 11.0)]
    args[3] = rows("stints", {"stint_number": 1}, *stints[1:])
    assert "stop" not in {r["check"] for r in
                          reports.feed_conflicts(*args).collect()}
