"""Driver profiles, distributions and null profiles on small hand-made tables.
All names and values are made up for the tests."""

from paddock.plans import championship, laps, pits, tyres, weather
from paddock.sources import schemas

NAN = float("nan")


def table(spark, name, rows):
    """Rows given as dicts; absent fields are null."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame(
        [tuple(r.get(f) for f in schema.names) for r in rows], schema)


def test_profiles_take_wins_and_the_last_standing(spark):
    roster = spark.createDataFrame(
        [(f"Driver {n}", "ABC", n, "FIN", "Red", 1, 2025, "Race", "Race")
         for n in (4, 5)],
        "name string, name_acronym string, number long, country string, "
        "team string, session_key long, year long, session_name string, "
        "session_type string")
    wins = spark.createDataFrame(
        [(4, 2, 3)], "driver_number long, wins long, podiums long")
    sessions = spark.createDataFrame(
        [(k, name, 2025, f"2025-0{k}-01") for k, name in (
            (1, "Race"), (2, "Race"), (3, "Practice 1"))],
        "session_key long, session_name string, year long, date_start string")
    standings = table(spark, "championship_drivers", [
        {"session_key": s, "driver_number": 4, "points_current": p,
         "position_current": 1} for s, p in ((1, 25.0), (2, 50.0), (2, 50.0))])
    got = {r.number: (r.current_points_2025, r.championship_position_2025,
                      r.wins, r.podiums) for r in championship.driver_profiles(
        roster, wins, standings, sessions).collect()}
    assert got == {4: (50.0, 1, 2, 3), 5: (None, None, 0, 0)}


def test_stint_lengths_per_compound(spark):
    stints = spark.createDataFrame(
        [("SOFT", 1, 10, 10), ("SOFT", 1, 11, 11), ("SOFT", 1, 14, 14),
         ("SOFT", None, 9, None), (None, 1, 5, 5), ("HARD", 1, 30, 30)],
        "compound string, lap_start long, lap_end long, stint_length long")
    got = [tuple(r) for r in tyres.stint_length_summary(stints).collect()]
    # The mean of 10, 11 and 14 is 11.67; one stint alone has no deviation.
    assert got == [("HARD", 1, 30.0, None, 30.0, 30.0, 30.0, 30.0, 30.0),
                   ("SOFT", 3, 11.7, 2.1, 10.0, 10.5, 11.0, 12.5, 14.0)]


def test_weather_means_of_labelled_sessions(spark):
    measures = {m: 10.0 for m in schemas.MEASURES_WEATHER}
    rows = [{"session_key": s, "date": f"2024-05-01T12:0{minute}:00+00:00"}
            | measures | {"wind_direction": wind, "rainfall": rain}
            for s, minute, wind, rain in (
                (1, 0, 90.0, 0.0), (1, 2, 91.0, 0.0), (1, 4, 92.0, 1.0),
                (1, 5, 10.5, 0.0), (2, 0, 1.0, 0.0))]
    sessions = table(spark, "sessions", [
        {"session_key": k, "session_type": "Race", "session_name": "Race",
         "year": 2024, "circuit_short_name": circuit}
        for k, circuit in ((1, "Harbour"), (2, None))])
    got = sorted((r.date.minute, r.wind_direction, round(r.rainfall, 6),
                  r.circuit_short_name)
                 for r in weather.weather_buckets_by_circuit(
                     table(spark, "weather", rows + rows[:1]),
                     sessions).collect())
    assert got == [(0, 91.0, 0.333333, "Harbour"), (5, 10.0, 0.0, "Harbour")]


def test_nan_and_null_are_missing_laps_values(spark):
    rows = [{"session_key": 1, "driver_number": 4, "lap_number": n,
             "lap_duration": x, "segments_sector_1": s}
            for n, x, s in ((1, 90.0, []), (2, NAN, [None]), (3, None, None))]
    profile = {r.column_name: (r.stage, r.total, r.present, r.missing)
               for r in laps.lap_null_profile(table(
                   spark, "laps", rows + rows[:1])).collect()}
    assert set(profile) == set(schemas.LAP_COLUMNS)
    assert profile["lap_number"] == ("raw", 3, 3, 0)
    assert profile["lap_duration"] == ("raw", 3, 1, 2)
    assert profile["segments_sector_1"] == ("raw", 3, 2, 1)


def test_approximate_percentiles_of_few_values_are_exact(spark):
    clean = spark.createDataFrame(
        [(1, float(x)) for x in range(1, 101)] + [(2, 5.0)],
        "session_key long, lap_duration double")
    sessions = table(spark, "sessions", [
        {"session_key": 1, "session_name": "Race", "year": 2024}])
    assert [tuple(r) for r in laps.approx_lap_time_quantiles(
        clean, sessions).collect()] == [("Race", 2024, 100, 10., 50., 90.)]
    stops = table(spark, "pit", [
        {"session_key": 1, "driver_number": d, "lap_number": n,
         "pit_duration": x} for d, n, x in (
            (4, 1, 20.0), (4, 1, 20.0), (4, 2, 22.0), (5, 1, 30.0),
            (5, 2, NAN), (6, 1, 9.0))])
    drivers = table(spark, "drivers", [
        {"session_key": 1, "driver_number": d, "team_name": t}
        for d, t in ((4, "Red "), (5, "Red"), (6, None))])
    assert [tuple(r) for r in pits.approx_pit_median_by_team(
        stops, drivers).collect()] == [("Red", 3, 22.0, 30.0)]
