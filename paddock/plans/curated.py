"""Curated tables: calendar, entrants, laps, final positions, stints, stops
and the dashboard exports built from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import (
    composite_key, map_values, nan_to_null, parse_instant, present,
    strip_text,
)
from paddock.operators import join_at_offset
from paddock.plans.feed import (
    YEARS, driver_attrs, in_sessions, kept_sessions, race_sessions, sessions_where, unique,
)
from paddock.sources.schemas import LAP_COLUMNS, LAPS

# Running order of a session within its race weekend; any other name is 99.
SESSION_ORDER = {
    "Practice 1": 1,
    "Practice 2": 2,
    "Practice 3": 3,
    "Sprint Shootout": 4,
    "Sprint Qualifying": 5,
    "Sprint": 6,
    "Qualifying": 7,
    "Race": 8,
}
OTHER_SESSION_ORDER = 99

# The metric selector offered next to the session export of the dashboard.
METRIC_SELECTOR = ["Sector 1", "Sector 2", "Sector 3", "Full Lap"]


def session_calendar(sessions: DataFrame, years=YEARS) -> DataFrame:
    """Sessions of the given years with their running order in the weekend
    (matched on the exact session name)."""
    order = map_values("session_name", SESSION_ORDER, OTHER_SESSION_ORDER)
    return (sessions_where(sessions, years=years)
            .withColumn("session_order", order.cast("bigint")))


def circuit_sessions(sessions: DataFrame, location: str = "Porto Sereno",
                     names=("Race",), year_max: int = 2025) -> DataFrame:
    """One location's sessions filtered by exact name, up to a year."""
    return sessions_where(sessions, names=names, year_max=year_max) \
        .filter(F.col("location") == location)


def session_drivers(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Entrants of qualifying and race sessions up to 2025 with the session
    name, year and a ``<car>_<session>`` label."""
    kept = kept_sessions(sessions).select("session_key", "session_name",
                                          "year")
    return (unique(in_sessions(drivers, kept), "drivers")
            .join(kept, "session_key")
            .select(*drivers.columns, "session_name", "year",
                    composite_key("driver_number", "session_key")
                    .alias("driver_session_key")))


def lap_rows(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct laps of qualifying and race sessions up to 2025, NaN as null,
    in the sixteen feed columns."""
    kept = kept_sessions(sessions).select("session_key", "year")
    doubles = [f.name for f in LAPS.fields if f.dataType.typeName() == "double"]
    return (unique(in_sessions(laps, kept), "laps")
            .select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c)
                      for c in LAP_COLUMNS]))


def lap_table(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Dashboard lap table, sorted by session, car and lap."""
    return (lap_rows(laps, sessions)
            .withColumn("driver_session_key",
                        composite_key("driver_number", "session_key"))
            .orderBy("session_key", "driver_number", "lap_number"))


def latest_positions(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each car's last position record per qualifying or race session up to
    2025 (unordered).

    The last record is the latest instant; on equal instants a null position
    wins, then the largest.  It is a ``max_by`` aggregate, combined map-side,
    so a car with very many records is never sorted in one task.
    """
    kept = kept_sessions(sessions).select("session_key", "session_name",
                                          "year")
    # Exact copies cannot change a maximum, so no de-duplication shuffle.
    p = (positions
         .withColumn("ts", parse_instant("date"))
         .filter(F.col("ts").isNotNull())
         .join(kept.select("session_key"), "session_key", "left_semi"))
    order = F.struct("ts", F.col("position").isNull(), "position")
    last = (p.groupBy("session_key", "driver_number")
            .agg(F.max_by("position", order).alias("position")))
    return (last.join(kept, "session_key")
            .select("session_key", "driver_number", "position",
                    F.col("session_name").alias("session_type"), "year",
                    composite_key("driver_number", "session_key")
                    .alias("driver_session_key")))


def final_positions(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Final positions sorted by year, session type and position."""
    return latest_positions(positions, sessions).orderBy(
        "year", "session_type", F.asc_nulls_last("position"))


def laps_with_positions(laps: DataFrame, positions: DataFrame,
                        sessions: DataFrame) -> DataFrame:
    """Every dashboard lap with the car's final position (null when there is
    none), the session name as ``session_type`` and the year."""
    kept = kept_sessions(sessions).select(
        "session_key", F.col("session_name").alias("session_type"), "year")
    final = latest_positions(positions, sessions).select(
        "session_key", "driver_number", "position")
    return (lap_rows(laps, sessions)
            .join(final, ["session_key", "driver_number"], "left")
            .join(kept, "session_key")
            .select(*LAP_COLUMNS, "position", "session_type", "year"))


def race_stints(stints: DataFrame, sessions: DataFrame, years=YEARS
                ) -> DataFrame:
    """Distinct race stints with their year and length in laps."""
    races = race_sessions(sessions, years).select("session_key", "year")
    return (unique(in_sessions(stints, races), "stints")
            .join(races, "session_key")
            .withColumn("stint_length",
                        F.col("lap_end") - F.col("lap_start") + 1))


def stint_table(stints: DataFrame, drivers: DataFrame, sessions: DataFrame,
                years=YEARS) -> DataFrame:
    """Race stints with their length and the driver's acronym, name and team
    in that same race (so a mid-season team change never repeats a stint)."""
    return (race_stints(stints, sessions, years)
            .join(driver_attrs(drivers), ["session_key", "driver_number"],
                  "left")
            .select(*stints.columns, "year", "stint_length", "name_acronym",
                    "full_name", "team_name"))


def pit_with_compound(pit: DataFrame, stints: DataFrame, drivers: DataFrame,
                      sessions: DataFrame, years=YEARS) -> DataFrame:
    """Race stops with the stint fitted after the stop (the stint starting on
    the lap after the in-lap, exactly) and the driver's attributes.  Stops
    without a duration or a matched compound are dropped."""
    races = race_sessions(sessions, years).select("session_key", "year")
    stops = (in_sessions(pit.filter(present("pit_duration")), races)
             .distinct().join(races, "session_key")
             .withColumn("date", parse_instant("date"))
             .withColumn("stint_lap_start", F.col("lap_number") + 1))
    fitted = unique(in_sessions(stints, races), "stints").select(
        "session_key", "driver_number", "lap_start", "compound",
        "stint_number")
    out = join_at_offset(stops, fitted, ["session_key", "driver_number"],
                         "lap_number", "lap_start", offset=1, how="left")
    out = (out.filter(F.col("compound").isNotNull())
           .join(driver_attrs(drivers), ["session_key", "driver_number"],
                 "left"))
    return out.select(
        "meeting_key", "session_key", "driver_number", "lap_number", "date",
        "pit_duration", "lane_duration", "year", "stint_lap_start",
        "lap_start", "compound", "stint_number", "name_acronym", "full_name",
        "team_name")


def driver_year_dimension(drivers: DataFrame, sessions: DataFrame,
                          years=YEARS) -> DataFrame:
    """Distinct (year, car, acronym, name, team) seen in a year's races.
    Not unique on year and car: never join facts to it on those alone."""
    races = race_sessions(sessions, years).select("session_key", "year")
    return (drivers.join(races, "session_key")
            .select("year", "driver_number", "name_acronym", "full_name",
                    strip_text("team_name").alias("team_name"))
            .distinct())


def dashboard_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.orderBy(F.asc_nulls_last("year"))


def dashboard_drivers(drivers: DataFrame) -> DataFrame:
    return unique(drivers, "drivers").orderBy(F.desc_nulls_last("meeting_key"))


def dashboard_results(results: DataFrame) -> DataFrame:
    return unique(results, "session_result").orderBy(
        F.desc_nulls_last("session_key"))


def dashboard_meetings(meetings: DataFrame) -> DataFrame:
    return meetings.orderBy(F.desc_nulls_last("year"))


def metric_selector(spark) -> DataFrame:
    """The fixed four-row metric selector of the dashboard."""
    return spark.createDataFrame([(m,) for m in METRIC_SELECTOR], "metric string")
