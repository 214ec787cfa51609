"""Reports that bring several feed tables together: coverage of the feed, laps
with their circumstances, and one line per car and race."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import (
    VALUE_DECIMAL, nan_to_null, parse_instant, present,
)
from paddock.operators import join_latest, normalize_nan
from paddock.plans.curated import latest_positions, race_stints
from paddock.plans.feed import (
    RACE, YEARS, driver_attrs, in_sessions, race_sessions, readings,
    sessions_where, unique,
)
from paddock.plans.laps import clean_laps
from paddock.plans.tyres import car_strategies
from paddock.sources.schemas import COPY_KEYS

CAR = ["session_key", "driver_number"]

# Least number of parts for whole rows dealt out by car.  A fixed number keeps
# Spark from merging parts, each of which a task holds in memory.
CAR_PARTS = 200


def feed_coverage(sessions: DataFrame, feeds: dict[str, DataFrame]
                  ) -> DataFrame:
    """Rows, copies and missing cars of every session in every feed.

    ``feeds`` maps table names to tables and must hold ``drivers``, whose cars
    are those a session should have.  Sessions without data and data without a
    session have rows as well.  A feed without ``driver_number`` has no missing
    cars (null).
    """
    # A session's car has at most one entry for each feed.
    cars = _rows_per_car(feeds).groupBy(*CAR).agg(F.collect_list(
        F.struct("feed", "n_rows", "copies")).alias("found"))
    entered = F.exists("found", lambda f: f["feed"] == "drivers")
    counts = (cars.select("session_key", entered.alias("entered"),
                          F.inline("found"))
              .groupBy("session_key", "feed")
              .agg(F.sum("n_rows").alias("n_rows"),
                   F.sum("copies").alias("copies"),
                   F.count_if("entered").alias("cars")))
    by_session = counts.groupBy("session_key").agg(F.map_from_entries(
        F.collect_list(F.struct("feed", F.struct("n_rows", "copies", "cars"))))
        .alias("found"))
    every = F.explode(F.array(*[F.lit(name) for name in feeds]))
    rows = (sessions.select("session_key", "session_name")
            .join(by_session, "session_key", "full")
            .select("*", every.alias("feed")))
    found = F.try_element_at("found", F.col("feed"))
    entrants = F.try_element_at("found", F.lit("drivers"))["cars"]
    without_cars = [name for name, df in feeds.items()
                    if "driver_number" not in df.columns]
    zero = F.lit(0).cast("bigint")
    return rows.select(
        "session_key", "feed", "session_name",
        F.coalesce(found["n_rows"], zero).alias("n_rows"),
        F.coalesce(found["copies"], zero).alias("copies"),
        F.when(~F.col("feed").isin(without_cars),
               F.coalesce(entrants, zero) - F.coalesce(found["cars"], zero))
        .alias("missing_cars"))


def _rows_per_car(feeds: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows and copies per feed, session and car.  Copies are equal in
    every column; a corrected row with the same key is a row of its own.

    Rows are dealt out by car before they are counted: few are copies, so
    counting them where they are read would keep nearly all rows of a large
    file in the memory of one task.
    """
    tables = []
    for i, (name, df) in enumerate(feeds.items()):
        car = F.col("driver_number") if "driver_number" in df.columns \
            else F.lit(None).cast("bigint")
        tables.append(df.select(
            F.lit(name).alias("feed"), "session_key",
            car.alias("driver_number"),
            F.struct(*df.columns).alias(f"_row{i}")))
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True),
                  tables)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(max(CAR_PARTS, parts), *CAR)
    return (rows.groupBy(*rows.columns).agg(F.count("*").alias("_times"))
            .groupBy("feed", *CAR).agg(
                F.count("*").alias("n_rows"),
                F.sum(F.col("_times") - 1).alias("copies")))


def lap_features(laps: DataFrame, stints: DataFrame, weather: DataFrame,
                 positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every lap with its tyre, tyre age, and the weather and running position
    at its start.

    The tyre comes from the stint that the lap lies in (of several, the
    latest).  Weather and position are the latest at or before the lap's
    start; both are null for a lap without a start time.
    """
    rows = normalize_nan(unique(laps.select(
        *COPY_KEYS["laps"], "date_start", "lap_duration", "is_pit_out_lap"),
        "laps")).join(sessions.select("session_key", "year", "session_name"),
                      "session_key")
    fitted = unique(stints, "stints").groupBy(*CAR).agg(F.collect_list(
        F.struct("stint_number", "lap_start", "lap_end", "compound",
                 "tyre_age_at_start")).alias("_stints"))
    rows = rows.join(fitted, CAR, "left").withColumn(
        "_stint", F.array_max(F.filter("_stints", lambda s: F.col(
            "lap_number").between(s["lap_start"], s["lap_end"])))) \
        .drop("_stints")
    measures = ["air_temperature", "track_temperature", "rainfall"]
    air = readings(weather.withColumn("_text", F.col("date")))
    rows = join_latest(rows, air, ["session_key"], "date_start", "date",
                       measures, ties=["_text"])
    places = positions.filter(F.col("position").isNotNull()).withColumn(
        "date", parse_instant("date"))
    rows = join_latest(rows, places, CAR, "date_start", "date", ["position"],
                       ties=["position"])
    stint = F.col("_stint")
    return rows.select(
        "session_key", "driver_number", "lap_number", "year", "session_name",
        "lap_duration", "is_pit_out_lap", stint["compound"].alias("compound"),
        (stint["tyre_age_at_start"] + F.col("lap_number")
         - stint["lap_start"]).alias("tyre_age"),
        *measures, "position")


def race_report(results: DataFrame, sessions: DataFrame, drivers: DataFrame,
                positions: DataFrame, laps: DataFrame, pit: DataFrame,
                stints: DataFrame, years=YEARS) -> DataFrame:
    """One row per classified car and race: grid, finish, points, pace, pit
    stops and tyre strategy.  Cars without laps, stops or stints stay."""
    races = race_sessions(sessions, years).select("session_key", "year")
    grid = (in_sessions(positions, races)
            .withColumn("_ts", parse_instant("date"))
            .filter(F.col("_ts").isNotNull() & F.col("position").isNotNull())
            .groupBy(*CAR).agg(F.min_by("position", F.struct(
                "_ts", "position")).alias("grid")))
    pace = clean_laps(in_sessions(laps, races)).groupBy(*CAR).agg(
        F.count("*").alias("clean_laps"),
        F.min("lap_duration").alias("best_lap"),
        F.median("lap_duration").alias("median_lap"))
    lost = F.when(present("pit_duration"), F.col("pit_duration")).otherwise(0)
    stops = in_sessions(pit, races).distinct().groupBy(*CAR).agg(
        F.count("*").alias("stops"),
        F.sum(lost.cast(VALUE_DECIMAL)).cast("double").alias("pit_time"))
    strategies = car_strategies(race_stints(stints, sessions, years), CAR)
    cars = unique(in_sessions(results, races), "session_result").select(
        *CAR, F.col("position").alias("finish"), "points")
    for part in (driver_attrs(in_sessions(drivers, races),
                              ("full_name", "team_name")),
                 grid, pace, stops, strategies):
        cars = cars.join(part, CAR, "left")
    return (cars.join(races, "session_key")
            .na.fill(0, ["clean_laps", "stops", "pit_time"])
            .select("year", *CAR, "full_name", "team_name", "grid", "finish",
                    "points", "clean_laps", "best_lap", "median_lap", "stops",
                    "pit_time", "strategy"))


def feed_conflicts(results: DataFrame, laps: DataFrame, positions: DataFrame,
                   stints: DataFrame, pit: DataFrame, championship: DataFrame,
                   sessions: DataFrame) -> DataFrame:
    """Where two feeds disagree about one car in one session, with both values.

    ``laps``: laps in the classification and the last lap driven.
    ``finish``: classified and last recorded position.
    ``stints``: the last lap driven and the end of the last stint.
    ``points``: points in the classification and gained in the standings.
    ``stop``: the lap after a race stop and the nearest start of a later stint;
    a car with a stint of unknown start is left out.
    What only one feed knows is no conflict.
    """
    # Copies change no maximum and no set, so they need no removing.
    last_stint = F.max(F.struct("stint_number", "lap_end"))["lap_end"]
    later = F.collect_set(F.when(F.col("stint_number") > 1,
                                 F.col("lap_start")))
    pits = in_sessions(pit, sessions_where(sessions, RACE))
    gained = _decimal("points_current") - _decimal("points_start")
    feeds = [
        results.groupBy(*CAR).agg(
            F.max("number_of_laps").alias("classified_laps"),
            F.max("position").alias("classified"),
            F.max(_decimal("points")).alias("points")),
        laps.groupBy(*CAR).agg(F.max("lap_number").alias("last_lap")),
        latest_positions(positions, sessions).select(
            *CAR, F.col("position").alias("finish")),
        stints.groupBy(*CAR).agg(
            last_stint.alias("last_stint_end"),
            F.when(F.every(F.col("lap_start").isNotNull()), later)
            .alias("stint_starts")),
        championship.groupBy(*CAR).agg(F.max(gained).alias("gained")),
        pits.groupBy(*CAR).agg(F.collect_set(F.col("lap_number") + 1)
                               .alias("laps_after_stops"))]
    # Every feed gives a car one row, so its values meet in one exchange.
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  feeds)
    cars = rows.groupBy(*CAR).agg(*[
        F.max(c).alias(c) for c in rows.columns if c not in CAR])

    def check(name: str, a, b):
        return F.struct(F.lit(name).alias("check"),
                        F.col(a).cast("double").alias("a"),
                        F.col(b).cast("double").alias("b"))

    def nearest(lap):
        return F.array_min(F.transform("stint_starts", lambda start: F.struct(
            F.abs(start - lap).alias("distance"), start.alias("start"))))

    stops = F.transform("laps_after_stops", lambda lap: F.struct(
        F.lit("stop").alias("check"), lap.cast("double").alias("a"),
        nearest(lap)["start"].cast("double").alias("b")))
    found = F.concat(
        F.array(check("laps", "classified_laps", "last_lap"),
                check("finish", "classified", "finish"),
                check("stints", "last_lap", "last_stint_end"),
                check("points", "points", "gained")),
        F.coalesce(stops, F.array()))
    return cars.select(*CAR, F.inline(F.filter(
        found, lambda c: c["a"] != c["b"]))).select("check", *CAR, "a", "b")


def _decimal(name: str):
    """The value as given, so that differences are exact; NaN as null."""
    return nan_to_null(name).cast(VALUE_DECIMAL)
