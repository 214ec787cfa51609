"""Rankings and summaries on small hand-made tables with ties, nulls and
copies.  All names and values are made up for the tests."""

from paddock.plans import championship, laps, pits, tyres, weather


def _rows(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_fastest_crew_shares_first_place(spark):
    stops = spark.createDataFrame(
        [("Blue", 22.0), ("Blue", 23.0), ("Blue", 40.0), ("Red", 23.0),
         ("Red", 23.0), ("Red", 24.0), ("Green", 25.0), ("Green", 25.5),
         ("Green", 26.0), ("Few", 1.0), ("Few", 1.0), (None, 2.0),
         (None, 2.0), (None, 2.0)], "team_name string, pit_duration double")
    assert _rows(pits.fastest_crew(stops), "team_name", "n_stops", "median_s",
                 "slowest_s", "rank", "is_fastest", "median_spread") == [
        ("Blue", 3, 23.0, 40.0, 1, True, 2.5),
        ("Red", 3, 23.0, 24.0, 1, True, 2.5),
        ("Green", 3, 25.5, 26.0, 3, False, 2.5)]


def test_teams_and_countries(spark):
    profiles = spark.createDataFrame(
        [(2025, 9, 1, "Red", "NOR", 2), (2025, 9, 2, "Red", "FIN", 1),
         (2025, 9, 3, "Blue", "FIN", 3), (2025, 9, 4, None, None, 9),
         (2025, 9, 5, "Grey", "NOR", 0), (2024, 5, 1, "Grey", "FIN", 8)],
        "year int, session_key bigint, number bigint, team string, "
        "country string, wins bigint")
    assert _rows(championship.top_teams_by_wins(profiles, k=2),
                 "team", "wins") == [("Blue", 3), ("Red", 3)]
    # Car 1 counts for the country of its first season only.
    assert _rows(championship.drivers_by_country(profiles), "country",
                 "drivers", "is_leader") == [("FIN", 3, True),
                                             ("NOR", 1, False)]


def test_strategy_matrix_fills_absent_years(spark):
    counts = spark.createDataFrame(
        [(2023, "SOFT", 2), (2025, "SOFT", 1), (2024, "HARD", 4),
         (2024, None, 7)], "year bigint, strategy string, drivers bigint")
    got = tyres.strategy_matrix(counts, years=(2023, 2024, 2025))
    assert [tuple(r) for r in got.collect()] == [("HARD", 0, 4, 0),
                                                 ("SOFT", 2, 0, 1)]


def test_lap_leaderboard_gaps(spark):
    best = spark.createDataFrame(
        [(2025, "Bo", "Red", 80.5), (2025, "Al", "Red", 80.5),
         (2025, "Cy", None, 80.377), (2025, "Di", "Blue", None),
         (2024, "Ed", "Blue", 70.0)],
        "year int, full_name string, team_name string, fastest_lap double")
    assert _rows(laps.lap_leaderboard(best, k=3), "full_name", "gap_to_best",
                 "gap_label") == [("Cy", 0.0, "+0.000s"),
                                  ("Al", 0.123, "+0.123s"),
                                  ("Bo", 0.123, "+0.123s")]


def test_record_lap_of_each_year(spark):
    sessions = spark.createDataFrame(
        [(1, "Race", 2023, "Here"), (2, "Race", 2024, "Here"),
         (3, "Qualifying", 2024, "Here")],
        "session_key bigint, session_name string, year bigint, "
        "location string")
    driven = spark.createDataFrame(
        [(1, 4, 1, 81.25, False), (1, 5, 1, 81.25, False),
         (1, 5, 2, 60.0, True), (1, 5, 3, 60.0, None),
         (1, 5, 4, float("nan"), False), (2, 5, 7, 80.0, False),
         (2, 5, 7, 80.0, False), (3, 4, 1, 70.0, False)],
        "session_key bigint, driver_number bigint, lap_number bigint, "
        "lap_duration double, is_pit_out_lap boolean")
    drivers = spark.createDataFrame(
        [(1, 4, "ANN")], "session_key bigint, driver_number bigint, "
        "name_acronym string")
    assert _rows(laps.record_lap_by_year(driven, sessions, drivers), "year",
                 "driver", "lap_number", "lap_label",
                 "change_first_to_last") == [
        (2023, "ANN", 1, "1:21.250", 1.25), (2024, "5", 7, "1:20.000", 1.25)]


def test_circuit_temperatures(spark):
    sessions = spark.createDataFrame(
        [(1, "Race", 2024, "Here", "Oval"), (2, "Race", 2024, "There", "Hill"),
         (3, "Race", 2024, "Away", None)],
        "session_key bigint, session_name string, year bigint, "
        "location string, circuit_short_name string")
    buckets = spark.createDataFrame(
        [(1, 20.0, 30.0), (1, 21.0, 33.0), (1, None, None), (2, 25.0, 40.0),
         (3, 50.0, 60.0)], "session_key bigint, air_temperature double, "
        "track_temperature double")
    assert _rows(weather.hottest_circuits(buckets, sessions), "rank",
                 "circuit_short_name", "mean_track_temperature") == [
        (1, "Hill", 40.0), (2, "Oval", 31.5)]
    assert _rows(weather.air_vs_track(buckets, sessions),
                 "circuit_short_name", "mean_air", "mean_track", "gap") == [
        ("Oval", 20.5, 31.5, 11.0), ("Hill", 25.0, 40.0, 15.0)]
