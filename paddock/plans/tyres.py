"""Tyre-strategy analyses over race stints (the output of
``curated.stint_table``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import exact_mean, rounded
from paddock.operators import (
    collapse_tail, describe, pivot_wide, rank_with_ties, sequence_string,
    share_within,
)
from paddock.plans.feed import YEARS, in_sessions, race_sessions, unique
from paddock.plans.laps import TIME_DECIMAL, clean_laps
from paddock.sources.schemas import COPY_KEYS

# Separator between compounds of a strategy: space, U+2192 (rightwards
# arrow), space.
STRATEGY_SEPARATOR = " → "
DEFAULT_TARGET = "MEDIUM → HARD"
OTHER_STRATEGIES = "Other (one-off strategies)"
CAR_RACE = ["year", "session_key", "driver_number"]


def clean_stints(stints: DataFrame) -> DataFrame:
    """Stints with known first lap, last lap and length."""
    return stints.filter(F.col("lap_start").isNotNull()
                         & F.col("lap_end").isNotNull()
                         & F.col("stint_length").isNotNull())


def stint_length_summary(stints: DataFrame) -> DataFrame:
    """Distribution of stint length per compound, to 1 decimal (half even)."""
    s = clean_stints(stints).filter(F.col("compound").isNotNull())
    return describe(s, ["stint_length"], by=["compound"], digits=1,
                    half_even=True, long_form=False).orderBy("compound")


def _stops_per_car(stints: DataFrame) -> DataFrame:
    return clean_stints(stints).groupBy(*CAR_RACE).agg(
        (F.max("stint_number") - 1).alias("pit_stops"),
        F.max("name_acronym").alias("name_acronym"),
        F.max("full_name").alias("full_name"))


def stops_per_driver(stints: DataFrame) -> DataFrame:
    """Per year, the distribution of stops per car and race (highest stint
    number minus one), to 1 decimal (half even)."""
    return describe(_stops_per_car(stints), ["pit_stops"], by=["year"],
                    digits=1, half_even=True, long_form=False).orderBy("year")


def compound_share(stints: DataFrame) -> DataFrame:
    """Percentage of each year's stints on each compound."""
    counts = (clean_stints(stints).filter(F.col("compound").isNotNull())
              .groupBy("year", "compound").agg(F.count("*").alias("stints")))
    shared = share_within(counts, ["year"], "stints", "_pct")
    return shared.select("year", "compound", "stints",
                         rounded(F.col("_pct"), 1, True).alias("pct")) \
        .orderBy("year", "compound")


def avg_stint_length(stints: DataFrame) -> DataFrame:
    """Mean stint length (1 decimal, halves away from zero) and count per
    year and compound, longest first within a year."""
    return (clean_stints(stints).groupBy("year", "compound").agg(
        rounded(exact_mean("stint_length"), 1, False).alias("avg_length"),
        F.count("*").alias("stints"))
        .orderBy(F.asc_nulls_last("year"), F.desc("avg_length"),
                 F.asc_nulls_last("compound")))


def starting_compounds(stints: DataFrame) -> DataFrame:
    """Frequency of first-stint compounds per year."""
    return (clean_stints(stints)
            .filter((F.col("stint_number") == 1)
                    & F.col("compound").isNotNull())
            .groupBy("year", "compound").agg(F.count("*").alias("freq"))
            .orderBy(F.asc_nulls_last("year"), F.desc("freq"), "compound"))


def most_stops(stints: DataFrame, max_rank: int = 2) -> DataFrame:
    """Cars with most stops in a race: ranks up to ``max_rank`` per year,
    ties kept."""
    ranked = rank_with_ties(_stops_per_car(stints), ["year"],
                            F.desc("pit_stops"), "rank", max_rank)
    return ranked.select("year", "rank", "session_key", "driver_number",
                         "name_acronym", "full_name", "pit_stops") \
        .orderBy("year", "rank", "session_key", "driver_number")


def car_strategies(stints: DataFrame, keys: list[str] = CAR_RACE
                   ) -> DataFrame:
    """Each car's compounds in stint order, and its number of stints."""
    return clean_stints(stints).groupBy(*keys).agg(
        sequence_string("compound", "stint_number", STRATEGY_SEPARATOR)
        .alias("strategy"),
        F.count("*").alias("_stints"))


def strategy_counts(stints: DataFrame) -> DataFrame:
    """Strategies counted per year and number of stops; single-stint cars
    excluded."""
    return (car_strategies(stints).filter(F.col("_stints") > 1)
            .groupBy("year", "strategy",
                     (F.col("_stints") - 1).alias("stops"))
            .agg(F.count("*").alias("drivers"))
            .orderBy("year", F.asc_nulls_last("strategy"), "stops"))


def strategy_matrix(counts: DataFrame, years=YEARS) -> DataFrame:
    """Car-races per strategy and year, one zero-filled column per year."""
    return pivot_wide(counts.filter(F.col("strategy").isNotNull()),
                      ["strategy"], "year", "drivers", list(years),
                      prefix="y").orderBy("strategy")


def strategy_dominance(counts: DataFrame,
                       target: str = DEFAULT_TARGET) -> DataFrame:
    """All-year totals with one-off strategies merged, and the target's
    total over the second row's."""
    totals = (counts.filter(F.col("strategy").isNotNull())
              .groupBy("strategy").agg(F.sum("drivers").cast("bigint")
                                       .alias("total")))
    rows = collapse_tail(totals, "strategy", "total", OTHER_STRATEGIES)
    is_other = (F.col("strategy") == OTHER_STRATEGIES).cast("int")
    ordered = rows.withColumn("row_order", F.row_number().over(
        Window.orderBy(is_other, F.desc("total"), "strategy")).cast("bigint"))
    everyone = Window.partitionBy()
    first_total = F.max(F.when(F.col("row_order") == 1, F.col("total"))) \
        .over(everyone)
    target_total = F.max(F.when((F.col("strategy") == target)
                                & (F.col("row_order") > 0), F.col("total"))) \
        .over(everyone)
    second_total = F.max(F.when(F.col("row_order") == 2, F.col("total"))) \
        .over(everyone)
    second_name = F.max(F.when(F.col("row_order") == 2, F.col("strategy"))) \
        .over(everyone)
    numerator = F.coalesce(target_total, first_total).cast("double")
    ratio = F.when(second_total.isNull(), F.lit(0.0)) \
        .otherwise(numerator / second_total)
    return ordered.select("row_order", "strategy", "total",
                          ratio.alias("ratio"),
                          second_name.alias("denominator")) \
        .orderBy("row_order")


def tyre_degradation(laps: DataFrame, stints: DataFrame, sessions: DataFrame,
                     years=YEARS, slowest: str = "1.07") -> DataFrame:
    """Seconds that a race lap gets slower per lap of tyre age, per circuit
    and compound.

    A least-squares slope over clean laps with an intercept for each stint, so
    cars of different speed compare.  Left out are in-laps and laps longer than
    ``slowest`` times the race's shortest.  The slope is null when no stint has
    two laps.
    """
    races = race_sessions(sessions, years).select("session_key", "location")
    lap = clean_laps(in_sessions(laps, races)).select(
        *COPY_KEYS["laps"], "lap_duration")
    shortest = lap.groupBy("session_key").agg(
        F.min("lap_duration").alias("_shortest"))
    limit = F.lit(slowest).cast("decimal(6,4)") \
        * F.col("_shortest").cast(TIME_DECIMAL)
    lap = lap.join(shortest, "session_key").filter(
        F.col("lap_duration").cast(TIME_DECIMAL) <= limit)
    known = unique(in_sessions(stints, races), "stints").dropna(
        subset=["lap_start", "lap_end", "compound", "tyre_age_at_start"]) \
        .drop("meeting_key")
    driven = lap.join(known, ["session_key", "driver_number"]).filter(
        (F.col("lap_number") >= F.col("lap_start"))
        & (F.col("lap_number") < F.col("lap_end")))
    age = F.col("tyre_age_at_start") + F.col("lap_number") - F.col("lap_start")
    per_stint = driven.groupBy(*COPY_KEYS["stints"], "compound").agg(
        F.count("*").alias("laps"),
        F.regr_sxy("lap_duration", age).alias("_sxy"),
        F.regr_sxx("lap_duration", age).alias("_sxx"))
    return (per_stint.join(races, "session_key")
            .groupBy("location", "compound")
            .agg(F.count("*").alias("stints"), F.sum("laps").alias("laps"),
                 F.try_divide(F.sum("_sxy"), F.sum("_sxx"))
                 .alias("loss_per_lap")))
