"""Pit-stop analyses over the race stops with their fitted compound
(the output of ``curated.pit_with_compound``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import (
    exact_mean, exact_percentile, present, rounded, strip_text,
)
from paddock.operators import agree, describe
from paddock.operators.ordering import numbered
from paddock.plans.feed import unique

STD_DECIMAL = "decimal(38,12)"


def pit_quality(stops: DataFrame) -> DataFrame:
    """One-row health check: stops, years, duration availability and how
    often the two durations disagree."""
    return stops.agg(
        F.count("*").alias("n_stops"),
        F.count_distinct("year").alias("n_years"),
        F.count_if(present("pit_duration")).alias("pit_duration_present"),
        F.count_if(present("lane_duration")).alias("lane_duration_present"),
        F.count_if(~agree("pit_duration", "lane_duration")).alias("n_differ"),
    ).withColumn("always_equal", F.col("n_differ") == 0)


def pit_stops_per_year(stops: DataFrame) -> DataFrame:
    return (stops.filter(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count("*").alias("stops")).orderBy("year"))


def pit_lane_mismatch(stops: DataFrame) -> DataFrame:
    """Stops whose pit and lane durations are not both present and equal."""
    return stops.filter(~agree("pit_duration", "lane_duration")).select(
        "session_key", "driver_number", "lap_number", "date", "year",
        "team_name", "pit_duration", "lane_duration")


def pit_duration_describe(stops: DataFrame) -> DataFrame:
    """Overall distribution of stop durations, to 2 decimals (half even)."""
    return describe(stops.withColumn("pit_duration", F.when(
        present("pit_duration"), F.col("pit_duration"))), ["pit_duration"],
        digits=2, half_even=True, long_form=False)


def pit_duration_by_year(stops: DataFrame) -> DataFrame:
    """Count, mean, median, fastest and slowest stop per year."""
    d = stops.filter(F.col("year").isNotNull() & present("pit_duration"))
    return d.groupBy("year").agg(
        F.count("pit_duration").alias("n_stops"),
        rounded(exact_mean("pit_duration"), 2, True).alias("mean"),
        rounded(exact_percentile("pit_duration", 0.5), 2, True)
        .alias("median"),
        rounded(F.min("pit_duration").cast(STD_DECIMAL), 2, True)
        .alias("fastest"),
        rounded(F.max("pit_duration").cast(STD_DECIMAL), 2, True)
        .alias("slowest")).orderBy("year")


def pit_by_team(stops: DataFrame) -> DataFrame:
    """Per team: stops, median, mean, std and fastest stop (2 decimals,
    half even), ordered by the rounded median."""
    d = stops.filter(F.col("team_name").isNotNull())
    return d.groupBy("team_name").agg(
        F.count("*").alias("n_stops"),
        rounded(exact_percentile("pit_duration", 0.5), 2, True)
        .alias("median"),
        rounded(exact_mean("pit_duration"), 2, True).alias("mean"),
        rounded(F.stddev_samp("pit_duration").cast(STD_DECIMAL), 2, True)
        .alias("std"),
        rounded(F.min("pit_duration").cast(STD_DECIMAL), 2, True)
        .alias("fastest")).orderBy(F.asc_nulls_last("median"), "team_name")


def slowest_stops(stops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest stops (ties: session, car, lap ascending)."""
    order = [F.desc_nulls_last("pit_duration"), F.asc("session_key"),
             F.asc("driver_number"), F.asc("lap_number")]
    top = numbered(stops.orderBy(*order).limit(k), order)
    return top.select("rank", "year", "session_key", "driver_number",
                      "name_acronym", "team_name", "lap_number", "compound",
                      "pit_duration").orderBy("rank")


def team_consistency(stops: DataFrame, min_stops: int = 3) -> DataFrame:
    """Per team with enough stops: fastest, median and slowest (2 decimals,
    halves away from zero) and the worst stop's gap over the median, taken
    from the rounded values."""
    def r2(c):
        return F.round(c, 2)
    per_team = stops.groupBy("team_name").agg(
        F.count("*").alias("n_stops"),
        r2(F.min("pit_duration").cast(STD_DECIMAL)).alias("_fast"),
        r2(exact_percentile("pit_duration", 0.5)).alias("_med"),
        r2(F.max("pit_duration").cast(STD_DECIMAL)).alias("_slow"))
    return (per_team.filter(F.col("n_stops") >= min_stops).select(
        "team_name", "n_stops",
        F.col("_fast").cast("double").alias("fastest_s"),
        F.col("_med").cast("double").alias("median_s"),
        F.col("_slow").cast("double").alias("slowest_s"),
        r2(F.col("_slow") - F.col("_med")).cast("double")
        .alias("worst_vs_median_gap"))
        .orderBy(F.asc_nulls_last("median_s"), F.asc_nulls_last("team_name")))


def pit_timing_by_compound(stops: DataFrame) -> DataFrame:
    """When stops for each fitted compound happen in a race."""
    return stops.groupBy("compound").agg(
        F.count("*").alias("n_stops"),
        rounded(exact_mean("lap_number"), 1, False).alias("avg_pit_lap"),
        rounded(exact_percentile("lap_number", 0.5), 1, False)
        .alias("median_pit_lap"),
        F.min("lap_number").alias("earliest"),
        F.max("lap_number").alias("latest")).orderBy("avg_pit_lap",
                                                      "compound")


def fastest_crew(stops: DataFrame, min_stops: int = 3) -> DataFrame:
    """Teams with enough stops ranked by (unrounded) median stop time, with
    the fastest crew flagged and the spread of medians."""
    per_team = (stops.filter(F.col("team_name").isNotNull())
                .groupBy("team_name").agg(
                    F.count("*").alias("n_stops"),
                    exact_percentile("pit_duration", 0.5).alias("_med"),
                    F.max("pit_duration").alias("slowest_s"))
                .filter(F.col("n_stops") >= min_stops))
    everyone = Window.partitionBy()
    return (per_team.select(
        "team_name", "n_stops", F.col("_med").cast("double").alias("median_s"),
        "slowest_s",
        F.rank().over(Window.orderBy("_med")).cast("bigint").alias("rank"),
        (F.max("_med").over(everyone) - F.min("_med").over(everyone))
        .cast("double").alias("median_spread"))
        .withColumn("is_fastest", F.col("rank") == 1)
        .select("team_name", "n_stops", "median_s", "slowest_s", "rank",
                "is_fastest", "median_spread")
        .orderBy("median_s", "team_name"))


def approx_pit_median_by_team(pit: DataFrame, drivers: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stop time per team over
    all sessions (rank error at most n / accuracy)."""
    teams = (unique(drivers, "drivers")
             .select("session_key", "driver_number",
                     strip_text("team_name").alias("team_name")))
    stops = (pit.distinct().filter(present("pit_duration"))
             .join(teams, ["session_key", "driver_number"])
             .filter(F.col("team_name").isNotNull()))
    q = F.percentile_approx("pit_duration", [0.5, 0.9], accuracy)
    return (stops.groupBy("team_name").agg(F.count("*").alias("n"),
                                           q.alias("_q"))
            .select("team_name", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))
