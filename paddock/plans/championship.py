"""Championship points, standings extracts, rosters and driver profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import (
    VALUE_DECIMAL, map_values, nan_to_null, strip_text,
)
from paddock.operators import (
    complete_batches, count_when, first_row, last_non_null,
)
from paddock.plans.curated import latest_positions
from paddock.plans.feed import (
    RACE, YEARS, in_sessions, sessions_where, unique,
)

# Points for finishing positions 1 to 10 in a race; any other scores 0.
RACE_POINTS = {1: 25, 2: 18, 3: 15, 4: 12, 5: 10, 6: 8, 7: 6, 8: 4, 9: 2,
               10: 1}

SPRINT = "Sprint"

ROSTER_REQUIRED = ["full_name", "name_acronym", "driver_number",
                   "country_code", "team_name"]


def championship_standings(laps_with_positions: DataFrame,
                           points=RACE_POINTS) -> DataFrame:
    """Points per year and car from each race's last non-null lap position.

    Cars whose positions are all null stay with 0 points.  No sprint or
    fastest-lap points."""
    races = laps_with_positions.filter(F.col("session_type") == RACE)
    finish = (races.groupBy("year", "session_key", "driver_number")
              .agg(last_non_null("position", "lap_number").alias("position")))
    scored = finish.withColumn(
        "points", map_values("position", points, 0).cast("bigint"))
    return (scored.groupBy("year", "driver_number")
            .agg(F.sum("points").cast("bigint").alias("points"))
            .orderBy(F.asc_nulls_last("year"), F.desc("points"),
                     "driver_number"))


def championship_from_feed(laps: DataFrame, positions: DataFrame,
                           sessions: DataFrame,
                           points=RACE_POINTS) -> DataFrame:
    """The same standings as ``championship_standings`` over
    ``laps_with_positions``, planned for scale.

    Every lap of a car carries that car's final position, so the last
    non-null position by lap is the final position of any car with a race
    lap.  Laps are therefore reduced to the distinct cars of each race
    (map-side) before the final positions are joined, instead of joining
    the positions to every lap.
    """
    races = sessions_where(sessions, names=(RACE,), year_max=2025)
    cars = (laps.select("session_key", "driver_number")
            .join(races.select("session_key"), "session_key", "left_semi")
            .distinct())
    final = latest_positions(positions, races).select(
        "session_key", "driver_number", "position")
    finish = (cars.join(final, ["session_key", "driver_number"], "left")
              .join(races.select("session_key", "year"), "session_key"))
    scored = finish.withColumn(
        "points", map_values("position", points, 0).cast("bigint"))
    return (scored.groupBy("year", "driver_number")
            .agg(F.sum("points").cast("bigint").alias("points"))
            .orderBy(F.asc_nulls_last("year"), F.desc("points"),
                     "driver_number"))


def season_extract(standings: DataFrame, years=YEARS) -> DataFrame:
    """Standings of the given seasons with ``season`` renamed ``year``."""
    return (standings.filter(F.col("season").isin(list(years)))
            .withColumnRenamed("season", "year"))


def last_race_per_year(sessions: DataFrame, years=None) -> DataFrame:
    """Per year, the race with the highest session_key."""
    races = sessions_where(sessions, names=(RACE,), years=years)
    return (races.groupBy("year")
            .agg(F.max("session_key").alias("session_key"))
            .filter(F.col("year").isNotNull()))


def first_race_per_year(sessions: DataFrame, years=YEARS) -> DataFrame:
    """Per year, the race with the earliest start (ties: smaller key)."""
    races = sessions_where(sessions, names=(RACE,), years=years)
    return first_row(races, ["year"], ["date_start", "session_key"]).select(
        "session_key", "year", "session_name", "session_type")


def season_final_standings(championship: DataFrame,
                           sessions: DataFrame) -> DataFrame:
    """The feed's standings after each year's last race."""
    last = last_race_per_year(sessions)
    return (unique(championship, "championship_drivers").join(last,
                                                              "session_key")
            .select("year", "session_key", "driver_number",
                    F.col("points_current").alias("points"),
                    F.col("position_current").alias("position"))
            .orderBy("year", F.asc_nulls_last("position")))


def points_reconciliation(laps: DataFrame, positions: DataFrame,
                          sessions: DataFrame, results: DataFrame,
                          championship: DataFrame, year_max: int = 2025
                          ) -> DataFrame:
    """Season points per car from final positions, from the classifications
    and from the feed's standings, side by side, with their differences.

    A source without the car counts as 0, but the standings stay null, and a
    null difference never agrees.
    """
    computed = championship_from_feed(laps, positions, sessions).select(
        "year", "driver_number",
        F.col("points").cast("double").alias("computed_points"))
    scoring = sessions_where(sessions, (RACE, SPRINT), year_max=year_max) \
        .select("session_key", "session_name", "year")
    classified = unique(in_sessions(results, scoring), "session_result").join(
        scoring, "session_key").groupBy("year", "driver_number").agg(*[
            F.sum(F.when(F.col("session_name") == name, F.col("points")))
            .alias(column) for name, column in (
                (RACE, "race_points"), (SPRINT, "sprint_points"))])
    standings = season_final_standings(championship, sessions).select(
        "year", "driver_number", F.col("points").alias("standings_points"))
    sources = computed.unionByName(classified, allowMissingColumns=True) \
        .unionByName(standings, allowMissingColumns=True)
    counted = ["computed_points", "race_points", "sprint_points"]
    season = (sources.filter(F.col("year") <= year_max)
              .groupBy("year", "driver_number")
              .agg(*[F.max(c).alias(c) for c in [*counted, "standings_points"]])
              .na.fill(0, counted))
    race = F.col("race_points") - F.col("computed_points")
    total = F.col("standings_points") - F.col("race_points") \
        - F.col("sprint_points")
    return season.select(
        "*", race.alias("race_difference"), total.alias("season_difference"),
        F.coalesce((race == 0) & (total == 0), F.lit(False)).alias("agrees")) \
        .orderBy("year", "driver_number")


def season_roster(drivers: DataFrame, sessions: DataFrame,
                  years=YEARS) -> DataFrame:
    """Each year's entrants as listed at its first race.  A batch where a
    required attribute is missing on every row is skipped."""
    first = first_race_per_year(sessions, years)
    batch = unique(drivers, "drivers").join(first.select("session_key"),
                                            "session_key", "left_semi")
    batch = complete_batches(batch, "session_key", ROSTER_REQUIRED)
    return (batch.join(first, "session_key")
            .select(F.col("full_name").alias("name"), "name_acronym",
                    F.col("driver_number").alias("number"),
                    F.col("country_code").alias("country"),
                    strip_text("team_name").alias("team"),
                    "session_key", "year", "session_name", "session_type")
            .distinct())


def wins_podiums(results: DataFrame, sessions: DataFrame,
                 year: int = 2025) -> DataFrame:
    """Race wins and podiums per car number in one year; numbers without a
    podium have no row."""
    races = sessions_where(sessions, names=(RACE,), years=(year,)).select(
        "session_key")
    r = unique(results, "session_result").join(races, "session_key",
                                               "left_semi")
    counts = count_when(r, ["driver_number"],
                        wins=F.col("position") == 1,
                        podiums=F.col("position").between(1, 3))
    return counts.filter(F.col("podiums") > 0).select(
        "driver_number", F.col("wins").cast("bigint"),
        F.col("podiums").cast("bigint"))


def driver_profiles(roster: DataFrame, wins: DataFrame,
                    championship: DataFrame, sessions: DataFrame,
                    year: int = 2025) -> DataFrame:
    """Roster rows of every year with one year's wins, podiums and standing
    after that year's last race, joined by car number alone."""
    last = last_race_per_year(sessions, years=(year,)).select("session_key")
    standing = (unique(championship, "championship_drivers")
                .join(last, "session_key", "left_semi")
                .select(F.col("driver_number").alias("number"),
                        F.col("points_current").alias("current_points_2025"),
                        F.col("position_current")
                        .alias("championship_position_2025")))
    w = wins.select(F.col("driver_number").alias("number"), "wins",
                    "podiums")
    out = (roster.join(standing, "number", "left").join(w, "number", "left")
           .fillna(0, subset=["wins", "podiums"]))
    return out.select("name", "name_acronym", "number", "country", "team",
                      "session_key", "year", "session_name", "session_type",
                      "current_points_2025", "championship_position_2025",
                      "wins", "podiums")


def top_teams_by_wins(profiles: DataFrame, year: int = 2025,
                      k: int = 3) -> DataFrame:
    """The ``k`` teams with the most wins summed over that year's profiles."""
    per_team = (profiles.filter((F.col("year") == year)
                                & F.col("team").isNotNull())
                .groupBy("team").agg(F.sum("wins").cast("bigint")
                                     .alias("wins")))
    return per_team.orderBy(F.desc("wins"), "team").limit(k)


def drivers_by_country(profiles: DataFrame, k: int | None = None
                       ) -> DataFrame:
    """Distinct car numbers per country, counting each number's first
    profile row only; the leading countries are flagged."""
    first = first_row(profiles, ["number"], ["year", "session_key"])
    counts = (first.filter(F.col("country").isNotNull())
              .groupBy("country").agg(F.count("*").alias("drivers")))
    counts = counts.withColumn(
        "is_leader", F.col("drivers") == F.max("drivers").over(
            Window.partitionBy()))
    ordered = counts.orderBy(F.desc("drivers"), "country")
    return ordered.limit(k) if k is not None else ordered


__all__ = [
    "RACE_POINTS", "championship_standings", "championship_from_feed",
    "season_extract",
    "season_final_standings", "season_roster", "wins_podiums",
    "driver_profiles", "top_teams_by_wins", "drivers_by_country",
    "last_race_per_year", "first_race_per_year", "points_reconciliation",
]


def title_race(results: DataFrame, sessions: DataFrame,
               points_at_stake=None) -> DataFrame:
    """Points, place and gap of every driver after each race and sprint of a
    year, and whether the title is still within reach.

    A year's drivers are all that have a result in it, and each has a row for
    every round.  ``points_at_stake`` gives the most that one driver can still
    score in a session of each name (25 in a race and 8 in a sprint).
    """
    stake = points_at_stake or {RACE: 25, SPRINT: 8}
    scoring = sessions_where(sessions, list(stake))
    scored = unique(in_sessions(results, scoring), "session_result").select(
        "session_key", "driver_number",
        nan_to_null("points").cast(VALUE_DECIMAL).alias("points"))
    season = Window.partitionBy("year").orderBy("date_start", "session_key")
    later = season.rowsBetween(1, Window.unboundedFollowing)
    rounds = in_sessions(scoring, results).select(
        "year", "session_key",
        F.row_number().over(season).cast("bigint").alias("round"),
        F.coalesce(F.sum(map_values("session_name", stake)).over(later),
                   F.lit(0)).alias("left"))
    drivers = scored.join(rounds, "session_key").groupBy(
        "year", "driver_number").agg(F.map_from_entries(F.collect_list(
            F.struct("round", "points"))).alias("scores"))
    so_far = F.sum(F.coalesce(F.try_element_at("scores", F.col("round")),
                              F.lit(0))).over(
        Window.partitionBy("year", "driver_number").orderBy("round"))
    table = drivers.join(rounds, "year").withColumn("points", so_far)
    after = Window.partitionBy("year", "round")
    gap = F.max("points").over(after) - F.col("points")
    return table.select(
        "year", "round", "driver_number", "session_key",
        F.col("points").cast("double").alias("points"),
        F.rank().over(after.orderBy(F.desc("points"))).cast("bigint")
        .alias("position"), gap.cast("double").alias("gap"),
        (gap <= F.col("left")).alias("can_win"))


def driver_team_history(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row for each unbroken spell of a driver with a team.

    Drivers are told apart by name, whatever their number and its case.  A new
    season does not end a spell; coming back to a former team starts another.
    Entries without a name or a team count for nothing.
    """
    entries = unique(drivers, "drivers").select(
        "session_key", "driver_number",
        F.lower(strip_text("full_name")).alias("driver"),
        strip_text("team_name").alias("team_name")) \
        .filter((F.col("driver") != "") & (F.col("team_name") != "")) \
        .join(sessions.select("session_key", "date_start"), "session_key")
    career = Window.partitionBy("driver").orderBy(
        "date_start", "session_key", "driver_number")
    moved = F.coalesce(F.lag("team_name").over(career) != F.col("team_name"),
                       F.lit(True))
    spells = (entries.withColumn("moved", moved.cast("bigint"))
              .withColumn("spell", F.sum("moved").over(career.rowsBetween(
                  Window.unboundedPreceding, Window.currentRow)))
              .groupBy("driver", "spell", "team_name")
              .agg(F.min("date_start").alias("valid_from"),
                   F.count("*").alias("entries")))
    return spells.select(
        "driver", "spell", "team_name", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("driver")
                                  .orderBy("spell")).alias("valid_to"),
        "entries")
