"""Stream definitions: clean laps, running order and weather buckets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.functions import composite_key, parse_instant
from paddock.operators import latest_row, normalize_nan, resample_mean
from paddock.plans.feed import (
    YEARS, in_sessions, kept_sessions, sessions_where,
)
from paddock.plans.laps import is_clean
from paddock.session import state_dir
from paddock.sources import read_table, stream_records
from paddock.sources.readers import path_exists, table_path
from paddock.sources.schemas import (
    LAPS, MEASURES_WEATHER, POSITIONS, RESULT_RECORD, WEATHER,
)

LAP_KEY = ["session_key", "driver_number", "lap_number"]
CAR_KEY = ["session_key", "driver_number"]
READING_KEY = ["session_key", "date"]
MEASURES = list(MEASURES_WEATHER)
MERGE_EVERY = 100   # batches
LAP_TYPES, WEATHER_TYPES = (", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    for schema in (LAPS, WEATHER))
BUCKET_COLUMNS = ("date timestamp, " + ", ".join(
    f"{m} double" for m in MEASURES) + ", session_key bigint")
POSITION_COLUMNS = ("session_key bigint, driver_number bigint, ts timestamp, "
                    "unplaced boolean, position bigint")


def landed_stream(spark: SparkSession, data_dir: str, name: str,
                  schema) -> DataFrame:
    """Stream a landed table: either a folder ``<name>.parquet/`` that new
    files are added to, or a single ``<name>.parquet`` file in ``data_dir``."""
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet") \
        .parquet(data_dir.rstrip("/"))


def _home(spark: SparkSession, stream: str, data_dir: str) -> str:
    """The stream's folder (table and checkpoint) for one landing folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return state_dir(spark, "streams", stream, tag)


def _start(df: DataFrame, handler, checkpoint: str, name: str,
           trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def store_batch(rows: DataFrame, table: str, epoch: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch into a folder of its own.  A batch that is run
    again after a stop replaces exactly what it wrote before."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(
        f"{table}/epoch={epoch}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All stored batches, with their number as ``epoch``: the last merged
    table and the batches after it."""
    schema = f"{schema}, epoch bigint"
    merged = max(_numbered(spark, f"{table}-merged", "upto", True), default=-1)
    later = [f"{table}/epoch={n}" for n in _numbered(spark, table, "epoch")
             if n > merged]
    out = spark.createDataFrame([], schema)
    if merged >= 0:
        out = spark.read.schema(schema).parquet(
            f"{table}-merged/upto={merged}")
    if later:
        out = spark.read.schema(schema).option("basePath", table).parquet(
            *later).unionByName(out)
    return out


def merge_batches(spark: SparkSession, table: str, schema: str, epoch: int,
                  every: int, reduce: Callable[[DataFrame], DataFrame],
                  partition_by: tuple[str, ...] = ()) -> None:
    """After each ``every`` batches, write what counts of them as one table.

    Readers take it in place of the batches up to ``epoch`` once it is
    complete, so a stop halfway changes nothing.  They list and read at most
    ``every`` batches more.  The merged batches, and merged tables before the
    last, can then be deleted.
    """
    if epoch % every == every - 1:
        reduce(read_batches(spark, table, schema)).write.mode(
            "overwrite").partitionBy(*partition_by).parquet(
            f"{table}-merged/upto={epoch}")


def _numbered(spark: SparkSession, folder: str, name: str,
              complete: bool = False) -> list[int]:
    """The numbers of folders ``name=number``, maybe only of complete ones."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = [status.getPath().getName() for status in path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    return [int(n.partition("=")[2]) for n in found if n.startswith(f"{name}=")
            and (not complete or path_exists(spark, f"{folder}/{n}/_SUCCESS"))]


# Clean laps --------------------------------------------------------------

def start_clean_laps(spark: SparkSession, data_dir: str, table: str,
                     checkpoint: str, trigger: dict | None = None,
                     merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Append each batch's clean laps to ``table``; see :func:`read_laps`."""
    laps = landed_stream(spark, data_dir, "laps", LAPS).filter(is_clean())

    def handle(batch: DataFrame, epoch: int) -> None:
        store_batch(batch.dropDuplicates(LAP_KEY), table, epoch)
        merge_batches(spark, table, LAP_TYPES, epoch, merge_every,
                      lambda all_: all_.dropDuplicates(LAP_KEY))

    return _start(laps, handle, checkpoint, "clean_laps", trigger)


def read_laps(spark: SparkSession, table: str) -> DataFrame:
    """Stored clean laps; a copy that came in a later batch counts once."""
    return read_batches(spark, table, LAP_TYPES).dropDuplicates(LAP_KEY) \
        .select(*LAPS.fieldNames())


def clean_laps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean-lap stream over all landed laps; the clean table."""
    home = _home(spark, "clean_laps", data_dir)
    start_clean_laps(spark, data_dir, home + "/table",
                     home + "/checkpoint").awaitTermination()
    return read_laps(spark, home + "/table")


# Running order -----------------------------------------------------------

def start_final_positions(spark: SparkSession, data_dir: str, table: str,
                          checkpoint: str, trigger: dict | None = None,
                          merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Store the latest position of each car and session in each batch, for
    all sessions: a session's own row may land after its positions."""
    positions = landed_stream(spark, data_dir, "positions", POSITIONS)

    def handle(batch: DataFrame, epoch: int) -> None:
        store_batch(_latest(batch.select(
            *CAR_KEY, parse_instant("date").alias("ts"),
            F.col("position").isNull().alias("unplaced"), "position")
            .filter(F.col("ts").isNotNull())), table, epoch)
        merge_batches(spark, table, POSITION_COLUMNS, epoch, merge_every,
                      _latest)

    return _start(positions, handle, checkpoint, "final_positions", trigger)


def _latest(positions: DataFrame) -> DataFrame:
    """On equal instants a null position wins, then the largest."""
    last = F.max(F.struct("ts", "unplaced", "position")).alias("last")
    return positions.groupBy(*CAR_KEY).agg(last).select(*CAR_KEY, "last.*")


def read_positions(spark: SparkSession, table: str, sessions: DataFrame
                   ) -> DataFrame:
    """Current order in the qualifying and race sessions up to 2025."""
    kept = kept_sessions(sessions).select(
        "session_key", F.col("session_name").alias("session_type"), "year")
    return _latest(read_batches(spark, table, POSITION_COLUMNS)) \
        .join(kept, "session_key").select(
            *CAR_KEY, "position", "session_type", "year",
            composite_key("driver_number", "session_key")
            .alias("driver_session_key")) \
        .orderBy("year", "session_type", F.asc_nulls_last("position"))


def final_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running-order stream over all landed positions."""
    home = _home(spark, "final_positions", data_dir)
    start_final_positions(spark, data_dir, home + "/table",
                          home + "/checkpoint").awaitTermination()
    return read_positions(spark, home + "/table",
                          read_table(spark, data_dir, "sessions"))


# Weather buckets ---------------------------------------------------------

def start_weather_buckets(spark: SparkSession, data_dir: str, table: str,
                          readings_table: str, checkpoint: str,
                          trigger: dict | None = None,
                          merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep five-minute weather means of all sessions in ``table``.

    Readings are stored by day.  Each batch recomputes the buckets that it
    touches from all their readings, of which it reads those days only, so a
    late reading of any age counts, and counts once."""
    weather = landed_stream(spark, data_dir, "weather", WEATHER)
    columns = WEATHER_TYPES + ", day date"

    def handle(batch: DataFrame, epoch: int) -> None:
        instant = parse_instant("date")
        store_batch(batch.filter(instant.isNotNull()).dropDuplicates(
            READING_KEY).withColumn("day", F.to_date(instant)),
            readings_table, epoch, partition_by=("day",))
        stored = read_batches(spark, readings_table, columns) \
            .filter(F.col("epoch") <= epoch)
        touched = stored.filter(F.col("epoch") == epoch).select(
            "day", "session_key", _bucket_start(instant).alias("_bucket")) \
            .distinct()
        readings = stored.withColumn("_bucket", _bucket_start(instant)).join(
            touched, ["day", "session_key", "_bucket"], "left_semi") \
            .dropDuplicates(READING_KEY)
        buckets = resample_mean(
            normalize_nan(readings).withColumn("date", instant), "date",
            ["session_key"], MEASURES, "5 minutes", digits=1, half_even=True)
        store_batch(buckets.select("date", *MEASURES, "session_key"), table,
                    epoch)
        merge_batches(spark, readings_table, columns, epoch, merge_every,
                      lambda all_: all_.dropDuplicates(READING_KEY), ("day",))
        merge_batches(spark, table, BUCKET_COLUMNS, epoch, merge_every,
                      lambda all_: latest_row(all_, READING_KEY, ["epoch"]))

    return _start(weather, handle, checkpoint, "weather_buckets", trigger)


def _bucket_start(ts) -> F.Column:
    return F.window(ts, "5 minutes").start


def read_buckets(spark: SparkSession, table: str, sessions: DataFrame,
                 years=YEARS) -> DataFrame:
    """The latest means of each bucket, for the sessions of ``years``."""
    stored = in_sessions(read_batches(spark, table, BUCKET_COLUMNS),
                         sessions_where(sessions, years=years))
    return latest_row(stored, READING_KEY, ["epoch"]).select(
        "date", *MEASURES, "session_key")


def weather_buckets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather-bucket stream over all landed readings."""
    home = _home(spark, "weather_buckets", data_dir)
    start_weather_buckets(spark, data_dir, home + "/table",
                          home + "/readings",
                          home + "/checkpoint").awaitTermination()
    return read_buckets(spark, home + "/table",
                        read_table(spark, data_dir, "sessions"))


# Result files ------------------------------------------------------------

def start_result_files(spark: SparkSession, folder: str, table: str,
                       checkpoint: str, trigger: dict | None = None
                       ) -> StreamingQuery:
    """Append the records of landed result responses to ``table``.

    ``folder`` holds one JSON file for each response, named by its number.
    Every file is read once, also when a run stops halfway: Spark's file sink
    lists the files of finished batches, and readers see only those.
    """
    records = stream_records(spark, folder, RESULT_RECORD,
                             ("session_key", "driver_number"))
    response = F.regexp_extract("file", r"^(\d+)", 1).try_cast("bigint")
    return records.select(
        response.alias("response_id"), "record",
        *RESULT_RECORD.fieldNames()).writeStream.queryName("result_files") \
        .option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})) \
        .start(table, format="parquet", outputMode="append")


def load_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all result files landed so far; the table of their records."""
    home = _home(spark, "result_files", folder)
    start_result_files(spark, folder, home + "/table",
                       home + "/checkpoint").awaitTermination()
    return spark.read.parquet(home + "/table")
