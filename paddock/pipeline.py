"""Batch pipeline: stores the curated tables and writes the dashboard
exports, reading the landed feed in ``data_dir`` and writing under
``out_dir`` (shared storage on a cluster).

Stored tables are Parquet folders; exports are CSV folders with a header
(arrays as JSON text).  Every step replaces its previous output, except the
results table, which is merged by key so that re-ingesting the same
responses changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paddock import jobs
from paddock.operators import first_row
from paddock.plans import championship, curated, ingest
from paddock.plans.feed import by_year
from paddock.sources import read_table
from paddock.sources.sinks import (
    merge_into, read_buckets, replace_table, write_csv,
)

CAR_KEY = ["session_key", "driver_number"]


def store_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Calendar, clean laps, weather buckets, laps by year and car, and laps
    with positions.

    Championship standings are then computed from the stored laps with
    positions, which later jobs read instead of recomputing the join."""
    replace_table(jobs.session_calendar(spark, data_dir),
                  f"{out_dir}/tables/session_calendar")
    replace_table(jobs.clean_laps(spark, data_dir),
                  f"{out_dir}/tables/clean_laps")
    replace_table(jobs.weather_buckets(spark, data_dir),
                  f"{out_dir}/tables/weather_buckets", skip_empty=True)
    positions, sessions = (read_table(spark, data_dir, name)
                           for name in ("positions", "sessions"))
    replace_table(by_year(read_table(spark, data_dir, "laps"), sessions),
                  f"{out_dir}/tables/laps", partition_by=["year"],
                  bucket_by=CAR_KEY)
    laps = read_buckets(spark, f"{out_dir}/tables/laps", CAR_KEY, ["year"])
    replace_table(curated.laps_with_positions(laps, positions, sessions),
                  f"{out_dir}/tables/laps_with_positions",
                  partition_by=["year"])
    replace_table(jobs.lap_features(spark, data_dir),
                  f"{out_dir}/tables/lap_features")
    stored = spark.read.parquet(f"{out_dir}/tables/laps_with_positions")
    write_csv(championship.championship_standings(stored),
              f"{out_dir}/exports/championship_standings")


def write_exports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The CSV exports of the dashboards."""
    ex = f"{out_dir}/exports"
    write_csv(jobs.session_drivers(spark, data_dir), f"{ex}/session_drivers",
              single_file=True)
    write_csv(jobs.lap_table(spark, data_dir), f"{ex}/lap_table",
              order_by=["session_key", "driver_number", "lap_number"])
    write_csv(jobs.final_positions(spark, data_dir), f"{ex}/final_positions",
              order_by=["year", "session_type",
                        F.asc_nulls_last("position")])
    write_csv(jobs.stint_table(spark, data_dir), f"{ex}/stint_table")
    write_csv(jobs.pit_with_compound(spark, data_dir),
              f"{ex}/pit_with_compound")
    write_csv(jobs.weather_buckets_by_circuit(spark, data_dir),
              f"{ex}/weather_buckets_by_circuit")
    write_csv(jobs.season_extract(spark, data_dir), f"{ex}/season_extract")
    write_csv(jobs.constructor_standings_extract(spark, data_dir),
              f"{ex}/constructor_standings_extract")
    write_csv(jobs.race_report(spark, data_dir), f"{ex}/race_report")
    write_csv(jobs.driver_profiles(spark, data_dir), f"{ex}/driver_profiles")
    write_csv(jobs.dashboard_sessions_export(spark, data_dir),
              f"{ex}/sessions", order_by=["year"])
    write_csv(curated.metric_selector(spark), f"{ex}/metric_selector",
              single_file=True)
    write_csv(jobs.dashboard_drivers_export(spark, data_dir), f"{ex}/drivers",
              order_by=[F.desc_nulls_last("meeting_key")])
    write_csv(jobs.dashboard_results_export(spark, data_dir),
              f"{ex}/session_results",
              order_by=[F.desc_nulls_last("session_key")])
    write_csv(jobs.dashboard_meetings_export(spark, data_dir),
              f"{ex}/meetings", order_by=[F.desc_nulls_last("year")])


def ingest_results(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Parse landed result responses, quarantine those giving no rows and
    merge the rows into the results table keyed by session and car."""
    responses = read_table(spark, data_dir, "api_responses")
    rows = ingest.ingest_session_results(responses)
    # A body may name a car twice: the row with the best known place counts.
    key = ["session_key", "driver_number"]
    rows = first_row(rows, key, [F.col("position").isNull(), "position",
                                 F.struct(*rows.columns)])
    merge_into(rows, f"{out_dir}/tables/session_results", key,
               bucket_by=["session_key"])
    replace_table(ingest.quarantined_responses(responses),
                  f"{out_dir}/tables/quarantined_responses")


def run_all(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    store_tables(spark, data_dir, out_dir)
    write_exports(spark, data_dir, out_dir)
    ingest_results(spark, data_dir, out_dir)
