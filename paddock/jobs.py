"""One function per analysis, taking ``(spark, data_dir)``.

``data_dir`` holds the landed feed, one Parquet table per name
(``sessions.parquet``, ``laps.parquet``, ...).  Each function reads what it
needs with the declared schema and returns the lazy result DataFrame; the
stored tables and CSV exports the analyses feed are written by
``paddock.pipeline``.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import (
    championship, curated, ingest, laps, pits, races, reports, tyres,
)
from paddock.plans import weather as wx
from paddock.plans.feed import YEARS
from paddock.session import scratch_dir, state_dir
from paddock.sources import query_frames, read_table
from paddock.sources.readers import path_exists, table_path
from paddock.sources.schemas import TABLES

# Size of the lap table and what is missing from it.
LAP_OVERVIEW = """
SELECT count(*) AS total,
       count_if(lap_duration IS NULL) AS nan_laptime,
       count_if(duration_sector_1 IS NULL) AS nan_laptime_sector1,
       count_if(duration_sector_2 IS NULL) AS nan_laptime_sector2,
       count_if(duration_sector_3 IS NULL) AS nan_laptime_sector3,
       count_if(is_pit_out_lap) AS pit_out_lap
FROM laps
"""


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# Curated tables -----------------------------------------------------------

def session_calendar(spark, data_dir, years=YEARS):
    return curated.session_calendar(*_t(spark, data_dir, "sessions"), years)


def circuit_sessions(spark, data_dir, location: str = "Porto Sereno",
                     names=("Race",), year_max: int = 2025):
    return curated.circuit_sessions(*_t(spark, data_dir, "sessions"),
                                    location, names, year_max)


def session_drivers(spark, data_dir):
    return curated.session_drivers(*_t(spark, data_dir, "drivers", "sessions"))


def lap_table(spark, data_dir):
    return curated.lap_table(*_t(spark, data_dir, "laps", "sessions"))


def final_positions(spark, data_dir):
    return curated.final_positions(*_t(spark, data_dir, "positions",
                                       "sessions"))


def stint_table(spark, data_dir):
    return curated.stint_table(*_t(spark, data_dir, "stints", "drivers",
                                   "sessions"))


def pit_with_compound(spark, data_dir):
    return curated.pit_with_compound(*_t(spark, data_dir, "pit", "stints",
                                         "drivers", "sessions"))


def laps_with_positions(spark, data_dir):
    return curated.laps_with_positions(*_t(spark, data_dir, "laps",
                                           "positions", "sessions"))


def driver_year_dimension(spark, data_dir):
    return curated.driver_year_dimension(*_t(spark, data_dir, "drivers",
                                             "sessions"))


def dashboard_sessions_export(spark, data_dir):
    return curated.dashboard_sessions(*_t(spark, data_dir, "sessions"))


def dashboard_drivers_export(spark, data_dir):
    return curated.dashboard_drivers(*_t(spark, data_dir, "drivers"))


def dashboard_results_export(spark, data_dir):
    return curated.dashboard_results(*_t(spark, data_dir, "session_result"))


def dashboard_meetings_export(spark, data_dir):
    return curated.dashboard_meetings(*_t(spark, data_dir, "meetings"))


# Weather ------------------------------------------------------------------

def weather_buckets(spark, data_dir):
    return wx.weather_buckets(*_t(spark, data_dir, "weather", "sessions"))


def weather_buckets_by_circuit(spark, data_dir):
    return wx.weather_buckets_by_circuit(*_t(spark, data_dir, "weather",
                                             "sessions"))


def weather_with_sessions(spark, data_dir):
    return wx.weather_with_sessions(*_t(spark, data_dir, "weather",
                                        "sessions"))


def race_track_temperature(spark, data_dir):
    return wx.race_track_temperature(*_t(spark, data_dir, "weather",
                                         "sessions"))


def rainfall_by_session(spark, data_dir):
    return wx.rainfall_by_session(*_t(spark, data_dir, "weather", "sessions"))


def wind_vectors(spark, data_dir):
    return wx.wind_vectors(*_t(spark, data_dir, "weather", "sessions"))


def _buckets(spark, data_dir):
    """Five-minute means from the table kept for ``data_dir``, in which only
    days with new readings are computed."""
    w, s = _t(spark, data_dir, "weather", "sessions")
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    path = state_dir(spark, "weather-buckets", tag)
    wx.refresh_buckets(w, path)
    return wx.stored_buckets(spark, path, s), s


def hottest_years(spark, data_dir):
    return wx.hottest_years(*_buckets(spark, data_dir))


def hottest_circuits(spark, data_dir, k: int = 5):
    return wx.hottest_circuits(*_buckets(spark, data_dir), k)


def air_vs_track(spark, data_dir):
    return wx.air_vs_track(*_buckets(spark, data_dir))


def weather_quality(spark, data_dir):
    return wx.weather_quality(*_t(spark, data_dir, "weather"))


def weather_summary(spark, data_dir):
    return wx.weather_summary(_buckets(spark, data_dir)[0])


# Championship and drivers -------------------------------------------------

def championship_standings(spark, data_dir):
    return championship.championship_from_feed(
        *_t(spark, data_dir, "laps", "positions", "sessions"))


def season_extract(spark, data_dir):
    return championship.season_extract(*_t(spark, data_dir,
                                           "driver_standings"))


def constructor_standings_extract(spark, data_dir):
    return championship.season_extract(*_t(spark, data_dir,
                                           "constructor_standings"))


def season_final_standings(spark, data_dir):
    return championship.season_final_standings(
        *_t(spark, data_dir, "championship_drivers", "sessions"))


def season_roster(spark, data_dir):
    return championship.season_roster(*_t(spark, data_dir, "drivers",
                                          "sessions"))


def wins_podiums(spark, data_dir, year: int = 2025):
    return championship.wins_podiums(*_t(spark, data_dir, "session_result",
                                         "sessions"), year)


def driver_profiles(spark, data_dir, year: int = 2025):
    drivers, sessions, results, champ = _t(
        spark, data_dir, "drivers", "sessions", "session_result",
        "championship_drivers")
    roster = championship.season_roster(drivers, sessions)
    wins = championship.wins_podiums(results, sessions, year)
    return championship.driver_profiles(roster, wins, champ, sessions, year)


def top_teams_by_wins(spark, data_dir, year: int = 2025, k: int = 3):
    return championship.top_teams_by_wins(
        driver_profiles(spark, data_dir, year), year, k)


def drivers_by_country(spark, data_dir, k: int | None = None):
    return championship.drivers_by_country(driver_profiles(spark, data_dir), k)


def points_reconciliation(spark, data_dir):
    return championship.points_reconciliation(*_t(
        spark, data_dir, "laps", "positions", "sessions", "session_result",
        "championship_drivers"))


def title_race(spark, data_dir):
    return championship.title_race(*_t(spark, data_dir, "session_result",
                                       "sessions"))


def driver_team_history(spark, data_dir):
    return championship.driver_team_history(*_t(spark, data_dir, "drivers",
                                                "sessions"))


# Ingestion ----------------------------------------------------------------

def ingest_session_results(spark, data_dir):
    return ingest.ingest_session_results(*_t(spark, data_dir,
                                             "api_responses"))


def quarantined_responses(spark, data_dir):
    return ingest.quarantined_responses(*_t(spark, data_dir, "api_responses"))


def complete_driver_batches(spark, data_dir):
    return ingest.complete_driver_batches(*_t(spark, data_dir, "drivers"))


# Laps ---------------------------------------------------------------------

def _clean(spark, data_dir):
    return laps.clean_laps(*_t(spark, data_dir, "laps"))


def clean_laps(spark, data_dir):
    return _clean(spark, data_dir)


def sql_over_tables(spark, data_dir, query: str = LAP_OVERVIEW,
                    clean_laps_path: str | None = None):
    """One SQL query over the feed's tables by their names, and over
    ``laps_clean``, the stored table of clean laps.

    That table is read from ``clean_laps_path``, where ``paddock.pipeline``
    keeps it as ``tables/clean_laps``; without a path it is stored first."""
    words = set(re.findall(r"\w+", query.lower()))
    frames = {name: spark.read.parquet(table_path(data_dir, name))
              for name in TABLES if name in words
              and path_exists(spark, table_path(data_dir, name))}
    if "laps_clean" in words:
        if clean_laps_path is None:
            clean_laps_path = scratch_dir(spark, "clean-laps")
            _clean(spark, data_dir).write.parquet(clean_laps_path)
        frames["laps_clean"] = spark.read.parquet(clean_laps_path)
    return query_frames(spark, query, frames)


def lap_null_profile_clean(spark, data_dir):
    return lap_null_profile(spark, data_dir, "clean")


def lap_value_counts_clean(spark, data_dir):
    return lap_value_counts(spark, data_dir, "clean")


def lap_numeric_summary_clean(spark, data_dir):
    return lap_numeric_summary(spark, data_dir, "clean")


def driver_pace_over_20(spark, data_dir):
    return driver_pace(spark, data_dir, more_than=20)


def lap_null_profile(spark, data_dir, stage: str = "raw"):
    return laps.lap_null_profile(*_t(spark, data_dir, "laps"), stage=stage)


def lap_value_counts(spark, data_dir, stage: str = "raw"):
    return laps.lap_value_counts(*_t(spark, data_dir, "laps"), stage=stage)


def lap_numeric_summary(spark, data_dir, stage: str = "raw"):
    return laps.lap_numeric_summary(*_t(spark, data_dir, "laps"), stage=stage)


def lap_cleaning_loss(spark, data_dir):
    return laps.lap_cleaning_loss(*_t(spark, data_dir, "laps"))


def driver_pace(spark, data_dir, more_than: int | None = None):
    return laps.driver_pace(_clean(spark, data_dir), more_than)


def sector_reconciliation(spark, data_dir):
    return laps.sector_reconciliation(_clean(spark, data_dir))


def session_lap_stats(spark, data_dir):
    return laps.session_lap_stats(*_t(spark, data_dir, "laps", "sessions"))


def driver_best_laps(spark, data_dir):
    d, s = _t(spark, data_dir, "drivers", "sessions")
    return laps.driver_best_laps(_clean(spark, data_dir), d, s)


def lap_leaderboard(spark, data_dir, year: int = 2025, k: int = 10):
    return laps.lap_leaderboard(driver_best_laps(spark, data_dir), year, k)


def mean_best_lap_by_year(spark, data_dir):
    return laps.mean_best_lap_by_year(driver_best_laps(spark, data_dir))


def record_lap_by_year(spark, data_dir):
    return laps.record_lap_by_year(*_t(spark, data_dir, "laps", "sessions",
                                       "drivers"))


def session_driver_gaps(spark, data_dir):
    return laps.session_driver_gaps(_clean(spark, data_dir))


def approx_lap_time_quantiles(spark, data_dir):
    return laps.approx_lap_time_quantiles(_clean(spark, data_dir),
                                          *_t(spark, data_dir, "sessions"))


def teammate_gaps(spark, data_dir):
    return laps.teammate_gaps(*_t(spark, data_dir, "laps", "drivers",
                                  "sessions"))


# Reports over several tables ----------------------------------------------

def feed_coverage(spark, data_dir):
    names = ("drivers", "laps", "positions", "stints", "pit", "weather",
             "session_result", "championship_drivers")
    return reports.feed_coverage(
        *_t(spark, data_dir, "sessions"),
        dict(zip(names, _t(spark, data_dir, *names))))


def lap_features(spark, data_dir):
    return reports.lap_features(*_t(spark, data_dir, "laps", "stints",
                                    "weather", "positions", "sessions"))


def race_report(spark, data_dir):
    return reports.race_report(*_t(
        spark, data_dir, "session_result", "sessions", "drivers", "positions",
        "laps", "pit", "stints"))


def feed_conflicts(spark, data_dir):
    return reports.feed_conflicts(*_t(
        spark, data_dir, "session_result", "laps", "positions", "stints",
        "pit", "championship_drivers", "sessions"))


# Races lap by lap ---------------------------------------------------------

def race_trace(spark, data_dir):
    return races.race_trace(*_t(spark, data_dir, "laps", "sessions"))


def overtakes(spark, data_dir):
    return races.overtakes(race_trace(spark, data_dir),
                           *_t(spark, data_dir, "pit"))


def safety_car_periods(spark, data_dir, factor: float = 1.2):
    return races.safety_car_periods(*_t(spark, data_dir, "laps", "sessions"),
                                    factor)


# Pit stops ----------------------------------------------------------------

def _stops(spark, data_dir):
    return pit_with_compound(spark, data_dir)


def pit_quality(spark, data_dir):
    return pits.pit_quality(_stops(spark, data_dir))


def pit_stops_per_year(spark, data_dir):
    return pits.pit_stops_per_year(_stops(spark, data_dir))


def pit_lane_mismatch(spark, data_dir):
    return pits.pit_lane_mismatch(_stops(spark, data_dir))


def pit_duration_describe(spark, data_dir):
    return pits.pit_duration_describe(_stops(spark, data_dir))


def pit_duration_by_year(spark, data_dir):
    return pits.pit_duration_by_year(_stops(spark, data_dir))


def pit_by_team(spark, data_dir):
    return pits.pit_by_team(_stops(spark, data_dir))


def slowest_stops(spark, data_dir, k: int = 10):
    return pits.slowest_stops(_stops(spark, data_dir), k)


def team_consistency(spark, data_dir, min_stops: int = 3):
    return pits.team_consistency(_stops(spark, data_dir), min_stops)


def pit_timing_by_compound(spark, data_dir):
    return pits.pit_timing_by_compound(_stops(spark, data_dir))


def fastest_crew(spark, data_dir, min_stops: int = 3):
    return pits.fastest_crew(_stops(spark, data_dir), min_stops)


def approx_pit_median_by_team(spark, data_dir):
    return pits.approx_pit_median_by_team(*_t(spark, data_dir, "pit",
                                              "drivers"))


# Tyre strategy ------------------------------------------------------------

def _stints(spark, data_dir):
    return stint_table(spark, data_dir)


def stint_length_summary(spark, data_dir):
    return tyres.stint_length_summary(_stints(spark, data_dir))


def stops_per_driver(spark, data_dir):
    return tyres.stops_per_driver(_stints(spark, data_dir))


def compound_share(spark, data_dir):
    return tyres.compound_share(_stints(spark, data_dir))


def avg_stint_length(spark, data_dir):
    return tyres.avg_stint_length(_stints(spark, data_dir))


def starting_compounds(spark, data_dir):
    return tyres.starting_compounds(_stints(spark, data_dir))


def most_stops(spark, data_dir, max_rank: int = 2):
    return tyres.most_stops(_stints(spark, data_dir), max_rank)


def strategy_counts(spark, data_dir):
    return tyres.strategy_counts(_stints(spark, data_dir))


def strategy_matrix(spark, data_dir, years=YEARS):
    return tyres.strategy_matrix(strategy_counts(spark, data_dir), years)


def strategy_dominance(spark, data_dir, target: str = tyres.DEFAULT_TARGET):
    return tyres.strategy_dominance(strategy_counts(spark, data_dir), target)


def tyre_degradation(spark, data_dir):
    return tyres.tyre_degradation(*_t(spark, data_dir, "laps", "stints",
                                      "sessions"))
