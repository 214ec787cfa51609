"""Weather: five-minute buckets, labelled readings and the summaries built
on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import exact_mean, parse_instant
from paddock.operators import describe, null_profile, resample_mean
from paddock.operators.ordering import numbered
from paddock.plans.feed import (
    RACE, YEARS, in_sessions, readings, sessions_where, unique,
)
from paddock.session import checkpoint_root
from paddock.sources.readers import path_exists
from paddock.sources.schemas import MEASURES_WEATHER, WEATHER

MEASURES = list(MEASURES_WEATHER)
BUCKET = "5 minutes"
# Precision of the dashboard buckets: wind direction to whole degrees,
# rainfall unrounded (it is a share of readings), the rest to a tenth.
DASHBOARD_DIGITS = {"air_temperature": 1, "humidity": 1, "pressure": 1,
                    "rainfall": None, "track_temperature": 1,
                    "wind_direction": 0, "wind_speed": 1}
LABELS = ["session_type", "session_name", "year", "circuit_short_name"]


def weather_buckets(weather: DataFrame, sessions: DataFrame,
                    years=YEARS) -> DataFrame:
    """Five-minute exact means per session of the given years, each rounded
    to a tenth with halves to even; buckets with any null mean dropped.

    One shuffle on (session, bucket), with map-side partial sums."""
    chosen = sessions_where(sessions, years=years).select("session_key")
    r = readings(weather, chosen).filter(F.col("date").isNotNull())
    out = resample_mean(r, "date", ["session_key"], MEASURES, BUCKET,
                        digits=1, half_even=True)
    return out.select("date", *MEASURES, "session_key")


def refresh_buckets(weather: DataFrame, path: str) -> None:
    """Bring the stored five-minute means of all sessions up to date.

    The table lies in a folder for each day and keeps a fingerprint of the
    day's readings.  Only days whose readings changed are computed again, and
    only their folders are replaced.  A day without means keeps one row
    without a session, which :func:`stored_buckets` leaves out.
    """
    spark = weather.sparkSession
    day = F.to_date(parse_instant("date"))
    days = weather.withColumn("day", day).where("day is not null") \
        .groupBy("day").agg(F.sum(F.xxhash64(*WEATHER.fieldNames()).cast(
            "decimal(38,0)")).alias("source"))
    before = spark.createDataFrame([], "day date, source decimal(38,0)")
    if path_exists(spark, path):
        before = spark.read.parquet(path).select(
            "day", F.col("source").cast("decimal(38,0)")).distinct()
    changed = days.join(before.withColumnRenamed("source", "before"), "day",
                        "full").where(~F.col("source").eqNullSafe(
                            F.col("before"))).drop("before")
    checkpoint_root(spark)
    changed = changed.checkpoint()
    if changed.isEmpty():
        return
    rows = readings(weather.join(changed.select(F.col("day").alias("_day")),
                                 day == F.col("_day"), "left_semi"))
    means = resample_mean(rows, "date", ["session_key"], MEASURES, BUCKET)
    changed.join(means.withColumn("day", F.to_date("date")), "day", "left") \
        .repartition("day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day") \
        .parquet(path)


def stored_buckets(spark: SparkSession, path: str, sessions: DataFrame,
                   years=YEARS) -> DataFrame:
    """What :func:`weather_buckets` returns, from the stored table."""
    stored = spark.read.parquet(path).where("session_key is not null")
    return in_sessions(stored, sessions_where(sessions, years=years)).select(
        "date", *MEASURES, "session_key")


def weather_buckets_by_circuit(weather: DataFrame,
                               sessions: DataFrame) -> DataFrame:
    """Five-minute means of all sessions labelled with session type, name,
    year and circuit, at dashboard precision."""
    labelled = sessions.select("session_key", *LABELS).dropna(subset=LABELS)
    r = (readings(weather, labelled).filter(F.col("date").isNotNull())
         .join(labelled, "session_key"))
    out = resample_mean(r, "date", ["session_key", *LABELS], MEASURES, BUCKET,
                        digits=DASHBOARD_DIGITS, half_even=True)
    return out.select("date", *MEASURES, "session_key", *LABELS)


def weather_with_sessions(weather: DataFrame,
                          sessions: DataFrame) -> DataFrame:
    """Raw readings with their session's labels, ordered by time; a single
    ``meeting_key`` column, taken from the session."""
    s = sessions.select("session_key", "meeting_key", "session_name",
                        "session_type", "year", "location",
                        "circuit_short_name")
    return (readings(weather).drop("meeting_key").join(s, "session_key")
            .select("session_key", "meeting_key", "date", *MEASURES,
                    "session_name", "session_type", "year", "location",
                    "circuit_short_name")
            .orderBy(F.asc_nulls_last("date")))


def _labelled_readings(weather: DataFrame, sessions: DataFrame, names=None,
                       years=None) -> DataFrame:
    s = sessions_where(sessions, names=names, years=years).select(
        "session_key", "session_name", "year")
    return readings(weather, s).join(s, "session_key")


def race_track_temperature(weather: DataFrame, sessions: DataFrame,
                           years=YEARS) -> DataFrame:
    """Mean track temperature of race readings per year."""
    r = _labelled_readings(weather, sessions, names=(RACE,), years=years)
    return (r.groupBy("year")
            .agg(exact_mean("track_temperature").cast("double")
                 .alias("mean_track_temperature"),
                 F.count("track_temperature").alias("readings"))
            .filter(F.col("readings") > 0))


def rainfall_by_session(weather: DataFrame, sessions: DataFrame,
                        years=YEARS) -> DataFrame:
    """Share of readings with rain per year and session name."""
    r = _labelled_readings(weather, sessions, years=years)
    return (r.groupBy("year", "session_name")
            .agg(exact_mean("rainfall").cast("double").alias("mean_rainfall"),
                 F.count("rainfall").alias("_n"))
            .filter(F.col("_n") > 0).drop("_n"))


def wind_vectors(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race readings as wind angle in radians and speed, any year."""
    r = _labelled_readings(weather, sessions, names=(RACE,))
    return r.select("session_key", "date",
                    F.radians("wind_direction").alias("wind_direction_rad"),
                    "wind_speed")


def _buckets_with_sessions(buckets: DataFrame,
                           sessions: DataFrame) -> DataFrame:
    s = sessions.select("session_key", "year", "circuit_short_name")
    return buckets.join(s, "session_key")


def hottest_years(buckets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Years by unweighted mean of bucket air temperatures, hottest first."""
    per_year = (_buckets_with_sessions(buckets, sessions).groupBy("year")
                .agg(exact_mean("air_temperature").cast("double")
                     .alias("mean_air_temperature")))
    ranked = per_year.withColumn(
        "rank", F.rank().over(Window.orderBy(
            F.desc_nulls_last("mean_air_temperature"))).cast("bigint"))
    return (ranked.withColumn("is_hottest", F.col("rank") == 1)
            .orderBy(F.desc_nulls_last("mean_air_temperature"), "year"))


def hottest_circuits(buckets: DataFrame, sessions: DataFrame,
                     k: int = 5) -> DataFrame:
    """The ``k`` circuits with the highest mean bucket track temperature."""
    per_circuit = (_buckets_with_sessions(buckets, sessions)
                   .filter(F.col("circuit_short_name").isNotNull())
                   .groupBy("circuit_short_name")
                   .agg(exact_mean("track_temperature").cast("double")
                        .alias("mean_track_temperature")))
    order = [F.desc_nulls_last("mean_track_temperature"),
             F.asc("circuit_short_name")]
    top = per_circuit.orderBy(*order).limit(k)
    return numbered(top, order).select("rank", "circuit_short_name",
                                       "mean_track_temperature") \
        .orderBy("rank")


def air_vs_track(buckets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Mean air and track temperature per circuit and their gap."""
    per_circuit = (_buckets_with_sessions(buckets, sessions)
                   .filter(F.col("circuit_short_name").isNotNull())
                   .groupBy("circuit_short_name")
                   .agg(exact_mean("air_temperature").alias("_air"),
                        exact_mean("track_temperature").alias("_track")))
    return (per_circuit.select(
        "circuit_short_name",
        F.col("_air").cast("double").alias("mean_air"),
        F.col("_track").cast("double").alias("mean_track"),
        (F.col("_track") - F.col("_air")).cast("double").alias("gap"))
        .orderBy(F.asc_nulls_last("mean_track"), "circuit_short_name"))


def weather_quality(weather: DataFrame) -> DataFrame:
    """Total, present and missing values of each measure (NaN missing)."""
    return null_profile(unique(weather, "weather"), MEASURES)


def weather_summary(buckets: DataFrame) -> DataFrame:
    """Distribution of each measure over the five-minute buckets."""
    return describe(buckets, MEASURES)
