"""How races unfold lap by lap: the order at the end of every lap, who passes
whom, and the laps on which the whole field was slow.

Everything here looks at one race at a time, and a race has few laps and cars.
The chosen columns are therefore dealt out by session once; copies, laps in
order and cars in order then need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import exact_percentile, present
from paddock.plans.feed import RACE, in_sessions, sessions_where, unique
from paddock.sources.schemas import COPY_KEYS

CAR = ["session_key", "driver_number"]
LAP = ["session_key", "lap_number"]
PACE_DECIMAL = "decimal(24,12)"


def _race_laps(laps: DataFrame, sessions: DataFrame, *columns: str
               ) -> DataFrame:
    """Distinct laps of all races, those of one race together."""
    chosen = in_sessions(laps, sessions_where(sessions, RACE)).select(
        *COPY_KEYS["laps"], *columns)
    return unique(chosen.repartition("session_key"), "laps")


def race_trace(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """When each car ends each lap of a race, its place there, and its gaps in
    seconds to the first car and to the one ahead.

    A lap ends when the car's next one starts, or else after its own lap time.
    Cars are compared on the same lap number; equal ends go by car number.
    Laps whose end is unknown stay, without place and gaps.
    """
    car = Window.partitionBy(*CAR).orderBy("lap_number")
    order = Window.partitionBy(*LAP).orderBy(
        F.asc_nulls_last("lap_end"), "driver_number")
    next_start = F.when(F.lead("lap_number").over(car)
                        == F.col("lap_number") + 1,
                        F.lead("date_start").over(car))
    own_end = F.when(present("lap_duration"), F.timestamp_micros(
        F.unix_micros("date_start")
        + F.round(F.col("lap_duration") * 1e6).cast("bigint")))
    rows = _race_laps(laps, sessions, "date_start", "lap_duration") \
        .withColumn("lap_end", F.coalesce(next_start, own_end))
    return rows.select(
        *CAR, "lap_number", "lap_end",
        F.when(F.col("lap_end").isNotNull(), F.row_number().over(order))
        .cast("bigint").alias("position"),
        _seconds(F.first("lap_end").over(order)).alias("gap_to_leader"),
        _seconds(F.lag("lap_end").over(order)).alias("gap_ahead"))


def _seconds(since: Column) -> Column:
    """Seconds from ``since`` to the end of the lap."""
    return (F.unix_micros("lap_end") - F.unix_micros(since)) / 1e6


def overtakes(trace: DataFrame, pit: DataFrame) -> DataFrame:
    """Every pair of cars that changed order from one lap of a race to the
    next, and whether one of them was in the pits on either lap.

    ``trace`` is the result of ``race_trace``.  Only cars with a place on both
    laps count.  The cars of one lap, a few dozen, are compared in an array.
    """
    car = Window.partitionBy(*CAR).orderBy("lap_number")
    before = F.when(F.lag("lap_number").over(car) == F.col("lap_number") - 1,
                    F.lag("position").over(car))
    field = (trace.withColumn("before", before)
             .where("lap_number > 1 AND before IS NOT NULL "
                    "AND position IS NOT NULL")
             .groupBy(*LAP).agg(F.collect_list(F.struct(
                 "driver_number", "before", "position")).alias("cars")))
    stops = pit.groupBy("session_key").agg(F.collect_set(F.struct(
        "driver_number", "lap_number")).alias("stops"))

    def stopped(a: Column, b: Column) -> Column:
        return F.exists("stops", lambda s: s["driver_number"].isin(
            a["driver_number"], b["driver_number"]) & s["lap_number"].between(
                F.col("lap_number") - 1, F.col("lap_number")))

    passes = F.flatten(F.transform("cars", lambda a: F.transform(
        F.filter("cars", lambda b: (a["before"] > b["before"])
                 & (a["position"] < b["position"])),
        lambda b: F.struct(
            a["driver_number"].alias("driver_number"),
            b["driver_number"].alias("passed_number"),
            F.coalesce(stopped(a, b), F.lit(False)).alias("through_pits")))))
    return field.join(stops, "session_key", "left").select(
        *LAP, F.inline(passes))


def safety_car_periods(laps: DataFrame, sessions: DataFrame,
                       factor: float = 1.2) -> DataFrame:
    """Stretches of races on which the whole field was slow, as behind a
    safety car.

    The pace of a lap is the median time of all cars on it.  A lap counts as
    slow when its pace is more than ``factor`` times the median pace of the
    race's laps.  ``slowdown`` is the mean pace of the stretch in relation to
    that median.  A lap that nobody was timed on ends a stretch.
    """
    timed = _race_laps(laps.filter(present("lap_duration")), sessions,
                       "lap_duration")
    race = Window.partitionBy("session_key")
    paces = timed.groupBy(*LAP).agg(exact_percentile("lap_duration", 0.5)
                                    .cast(PACE_DECIMAL).alias("pace"))
    normal = paces.groupBy("session_key").agg(
        exact_percentile("pace", 0.5).cast(PACE_DECIMAL).alias("normal"),
        F.collect_list(F.struct("lap_number", "pace")).alias("laps"))
    slow = normal.select("session_key", "normal", F.inline("laps")).filter(
        F.col("pace") > F.lit(str(factor)).cast("decimal(8,4)")
        * F.col("normal"))
    # Consecutive lap numbers keep the same distance to their rank.
    stretch = F.col("lap_number") - F.row_number().over(
        race.orderBy("lap_number"))
    return slow.withColumn("stretch", stretch).groupBy(
        "session_key", "stretch").agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            (F.sum("pace").cast("double") / F.count("*")
             / F.first("normal").cast("double")).alias("slowdown")) \
        .drop("stretch")
