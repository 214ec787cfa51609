"""Lap analyses: cleaning, feed quality, pace and records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import (
    exact_mean, exact_percentile, gap_label, lap_time_label, present, rounded,
)
from paddock.operators import (
    describe, extreme_row, keep_frequent_keys, null_profile, row_loss,
    value_counts,
)
from paddock.operators.ordering import numbered
from paddock.plans.feed import (
    RACE, YEARS, driver_attrs, in_sessions, kept_sessions, sessions_where, unique,
)
from paddock.sources.schemas import COPY_KEYS, LAP_COLUMNS

# A clean lap has a lap time, all three sector times and the first
# intermediate and speed-trap speeds, and is not a pit-out lap.
CLEAN_REQUIRED = ["lap_duration", "duration_sector_1", "duration_sector_2",
                  "duration_sector_3", "i1_speed", "st_speed"]
NUMERIC_COLUMNS = ["lap_number", "duration_sector_1", "duration_sector_2",
                   "duration_sector_3", "i1_speed", "i2_speed",
                   "lap_duration", "st_speed"]
COUNT_DIMENSIONS = ["driver_number", "session_key", "is_pit_out_lap"]
# Decimal type wide enough for the sum of three sector times as given.
TIME_DECIMAL = "decimal(20,9)"


def is_clean(df: DataFrame | None = None) -> Column:
    """The clean-lap rule as one predicate (NaN counts as missing and a null
    pit-out flag fails)."""
    conds = [present(c) for c in CLEAN_REQUIRED]
    conds.append(F.coalesce(~F.col("is_pit_out_lap"), F.lit(False)))
    return reduce(lambda a, b: a & b, conds)


def clean_laps(laps: DataFrame) -> DataFrame:
    """Distinct laps passing the clean-lap rule, all columns unchanged.
    Applying the rule again changes nothing."""
    return unique(laps.filter(is_clean()), "laps")


def staged_laps(laps: DataFrame, stage: str) -> DataFrame:
    """Distinct laps (``raw``) or clean laps (``clean``)."""
    if stage == "raw":
        return unique(laps, "laps")
    if stage == "clean":
        return clean_laps(laps)
    raise ValueError(f"stage must be 'raw' or 'clean', not {stage!r}")


def lap_null_profile(laps: DataFrame, stage: str = "raw") -> DataFrame:
    """Total, present and missing values of every lap column."""
    prof = null_profile(staged_laps(laps, stage), list(LAP_COLUMNS))
    return prof.select(F.lit(stage).alias("stage"), "*")


def lap_value_counts(laps: DataFrame, stage: str = "raw") -> DataFrame:
    """Laps per car number, per session and per pit-out flag value."""
    counts = value_counts(staged_laps(laps, stage), COUNT_DIMENSIONS, "laps")
    return counts.select(F.lit(stage).alias("stage"), "*")


def lap_numeric_summary(laps: DataFrame, stage: str = "raw") -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric measure."""
    df = staged_laps(laps, stage)
    df = df.withColumns({c: F.when(~F.isnan(c), F.col(c))
                         for c in NUMERIC_COLUMNS if c != "lap_number"})
    return describe(df, NUMERIC_COLUMNS).select(
        F.lit(stage).alias("stage"), "*")


def lap_cleaning_loss(laps: DataFrame) -> DataFrame:
    """Rows before and after cleaning, in one pass over the distinct laps."""
    return row_loss(unique(laps, "laps"), is_clean())


def driver_pace(clean: DataFrame, more_than: int | None = None) -> DataFrame:
    """Mean clean lap time per car number, fastest and slowest flagged."""
    if more_than is not None:
        clean = keep_frequent_keys(clean, "driver_number", more_than)
    per_car = clean.groupBy("driver_number").agg(
        F.count("*").alias("laps"),
        exact_mean("lap_duration").cast("double").alias("avg_lap"))
    everyone = Window.partitionBy()
    return (per_car.withColumns({
        "is_fastest": F.col("avg_lap") == F.min("avg_lap").over(everyone),
        "is_slowest": F.col("avg_lap") == F.max("avg_lap").over(everyone)})
        .orderBy("avg_lap", "driver_number"))


def sector_reconciliation(clean: DataFrame) -> DataFrame:
    """Lap time, sum of sectors and their difference per clean lap, on the
    decimal values, each rounded to 3 decimals with halves away from zero."""
    dec = {c: F.col(c).cast(TIME_DECIMAL) for c in
           ("lap_duration", "duration_sector_1", "duration_sector_2",
            "duration_sector_3")}
    total = dec["duration_sector_1"] + dec["duration_sector_2"] \
        + dec["duration_sector_3"]
    return clean.select(
        "session_key", "driver_number", "lap_number",
        rounded(dec["lap_duration"], 3, False).alias("lap_duration"),
        rounded(total, 3, False).alias("sector_sum"),
        rounded(dec["lap_duration"] - total, 3, False).alias("difference"))


def _lap_time_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    as_dec = F.col("lap_duration").cast(TIME_DECIMAL)
    return df.groupBy(*keys).agg(
        rounded(exact_mean("lap_duration"), 3, False).alias("avg_lap"),
        rounded(F.min(as_dec), 3, False).alias("fastest_lap"),
        rounded(F.max(as_dec), 3, False).alias("slowest_lap"),
        rounded(F.stddev_samp("lap_duration").cast("decimal(38,12)"), 3,
                False).alias("std_lap"),
        F.count("*").alias("laps"))


def session_lap_stats(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Lap-time statistics per session name and year over all timed laps."""
    s = sessions.select("session_key", "session_name", "year")
    timed = unique(laps.filter(present("lap_duration")).select(
        *COPY_KEYS["laps"], "lap_duration"), "laps").join(s, "session_key")
    return _lap_time_stats(timed, ["session_name", "year"])


def driver_best_laps(clean: DataFrame, drivers: DataFrame,
                     sessions: DataFrame) -> DataFrame:
    """Fastest and mean clean race lap per year, driver name and team."""
    races = sessions.filter(F.col("session_name") == RACE).select(
        "session_key", "year")
    attrs = driver_attrs(drivers, ("full_name", "team_name"))
    laps = (clean.join(races, "session_key")
            .join(attrs, ["session_key", "driver_number"]))
    as_dec = F.col("lap_duration").cast(TIME_DECIMAL)
    out = laps.groupBy("year", "full_name", "team_name").agg(
        rounded(F.min(as_dec), 3, False).alias("fastest_lap"),
        rounded(exact_mean("lap_duration"), 3, False).alias("avg_lap"))
    return out.orderBy(F.asc_nulls_last("year"), "fastest_lap",
                       F.asc_nulls_last("full_name"),
                       F.asc_nulls_last("team_name"))


def lap_leaderboard(best: DataFrame, year: int = 2025,
                    k: int = 10) -> DataFrame:
    """The ``k`` fastest of a year by best race lap, with the gap to the
    best and its label."""
    order = [F.asc("fastest_lap"), F.asc_nulls_last("full_name"),
             F.asc_nulls_last("team_name")]
    of_year = best.filter((F.col("year") == year)
                          & F.col("fastest_lap").isNotNull())
    top = numbered(of_year.orderBy(*order).limit(k), order)
    leader = F.min("fastest_lap").over(Window.partitionBy())
    gap = rounded(F.col("fastest_lap").cast(TIME_DECIMAL)
                  - leader.cast(TIME_DECIMAL), 3, False)
    return (top.withColumn("gap_to_best", gap)
            .withColumn("gap_label", gap_label("gap_to_best"))
            .select("rank", "full_name", "team_name", "fastest_lap",
                    "gap_to_best", "gap_label")
            .orderBy("rank"))


def mean_best_lap_by_year(best: DataFrame) -> DataFrame:
    """Yearly mean of the already rounded best laps."""
    return best.groupBy("year").agg(
        exact_mean("fastest_lap").cast("double").alias("mean_fastest_lap"),
        F.count("*").alias("drivers")).orderBy(F.asc_nulls_last("year"))


def record_lap_by_year(laps: DataFrame, sessions: DataFrame,
                       drivers: DataFrame) -> DataFrame:
    """Fastest timed, non-pit-out race lap of each year with its driver's
    acronym (or number), an ``m:ss.fff`` label and the change from the first
    to the last year."""
    races = kept_sessions(sessions).filter(F.col("session_name") == RACE) \
        .select("session_key", "year")
    # Copies of a lap cannot change which lap is the fastest.
    candidates = laps.filter(
        present("lap_duration")
        & F.coalesce(~F.col("is_pit_out_lap"), F.lit(False))
    ).join(races, "session_key")
    best = extreme_row(
        candidates.select("year", "session_key", "driver_number",
                          "lap_number", "lap_duration"),
        ["year"], ["lap_duration", "session_key", "driver_number",
                   "lap_number"])
    names = driver_attrs(drivers, ("name_acronym",))
    out = best.join(names, ["session_key", "driver_number"], "left")
    everyone = Window.partitionBy()
    first = F.min_by(F.col("lap_duration").cast(TIME_DECIMAL),
                     F.col("year")).over(everyone)
    last = F.max_by(F.col("lap_duration").cast(TIME_DECIMAL),
                    F.col("year")).over(everyone)
    return (out.select(
        "year", "session_key", "driver_number", "lap_number", "lap_duration",
        F.coalesce("name_acronym", F.col("driver_number").cast("string"))
        .alias("driver"),
        lap_time_label("lap_duration").alias("lap_label"),
        (first - last).cast("double").alias("change_first_to_last"))
        .orderBy("year"))


def session_driver_gaps(clean: DataFrame) -> DataFrame:
    """Each car's best clean lap per session, its gap to the session's best
    and its competition rank."""
    per_car = clean.groupBy("session_key", "driver_number").agg(
        F.min("lap_duration").alias("best_lap"), F.count("*").alias("laps"))
    session = Window.partitionBy("session_key")
    gap = (F.col("best_lap").cast(TIME_DECIMAL)
           - F.min("best_lap").over(session).cast(TIME_DECIMAL))
    return per_car.select(
        "session_key", "driver_number", "best_lap",
        rounded(gap, 3, False).alias("gap_to_best"),
        F.rank().over(session.orderBy("best_lap")).cast("bigint")
        .alias("rank"),
        "laps")


def teammate_gaps(laps: DataFrame, drivers: DataFrame, sessions: DataFrame,
                  session_name: str = "Qualifying", years=YEARS) -> DataFrame:
    """Duels between team-mates per year: who had the faster best lap how
    often, and the median gap (negative when car a is faster).

    Car a has the smaller number.  A team with three cars gives three pairs;
    cars without a team are left out; equal laps count for neither.
    """
    chosen = sessions_where(sessions, (session_name,), years)
    best = clean_laps(in_sessions(laps, chosen)).groupBy(
        "session_key", "driver_number").agg(
            F.min("lap_duration").alias("best_lap"))
    teams = driver_attrs(in_sessions(drivers, chosen), ("team_name",))
    # A team enters two or three cars, so its pairs are made from one array.
    team = (best.join(teams.filter(F.col("team_name").isNotNull()),
                      ["session_key", "driver_number"])
            .groupBy("session_key", "team_name").agg(F.sort_array(
                F.collect_list(F.struct("driver_number", "best_lap")))
                .alias("cars")))
    pairs = F.flatten(F.transform("cars", lambda a, i: F.transform(
        F.slice("cars", i + 2, F.size("cars")),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    duels = team.select("session_key", "team_name", F.inline(pairs)).join(
        chosen.select("session_key", "year"), "session_key")
    a, b = F.col("a.best_lap"), F.col("b.best_lap")
    gap = (a.cast(TIME_DECIMAL) - b.cast(TIME_DECIMAL)).cast("double")
    return duels.groupBy(
        "year", "team_name", F.col("a.driver_number").alias("driver_a"),
        F.col("b.driver_number").alias("driver_b")).agg(
            F.count("*").alias("duels"), F.count_if(a < b).alias("a_faster"),
            F.count_if(b < a).alias("b_faster"),
            rounded(exact_percentile(gap, 0.5), 4, False).alias("median_gap"))


def approx_lap_time_quantiles(clean: DataFrame, sessions: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of clean lap time per
    session name and year (rank error at most n / accuracy)."""
    s = sessions.select("session_key", "session_name", "year")
    q = F.percentile_approx("lap_duration", [0.1, 0.5, 0.9], accuracy)
    return (clean.join(s, "session_key").groupBy("session_name", "year")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("session_name", "year", "n",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
