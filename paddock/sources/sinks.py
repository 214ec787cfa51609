"""Sinks: CSV exports, replaced tables and keyed merges.

A merge keeps a Parquet table keyed by some columns and partitioned into hash
buckets.  Each call rewrites only the buckets its new rows fall into (dynamic
partition overwrite), so a small batch touches a small part of a large table.
Merges are idempotent: running one again with the same rows leaves the table
as it is, which is what lets a restarted stream replay its last batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import checkpoint_root
from paddock.sources.readers import TIMESTAMP_FORMAT

BUCKET = "_bucket"


def _to_csv_columns(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays or structs: write them as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, order_by: list | None = None,
              single_file: bool = False) -> None:
    """Export with a header, replacing the previous export.

    With ``order_by`` the part files are globally ordered (range partitioned
    sort).  ``single_file`` funnels the rows through one task, which is only
    sensible for small dashboard extracts.
    """
    out = _to_csv_columns(df)
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.repartition(1)
    (out.write.mode("overwrite").option("header", True)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def replace_table(df: DataFrame, path: str, skip_empty: bool = False,
                  partition_by: list[str] | None = None,
                  bucket_by: list[str] | None = None, buckets: int = 64
                  ) -> bool:
    """Create or replace a stored Parquet table.

    The new table is written to a folder beside ``path`` and takes its place
    by renaming once it is complete.  A write that fails leaves the old table
    as it was, and ``df`` may read the table that it replaces.  The old table
    stays beside the new one as ``<path>.replaced-<time>``, for readers that
    still use it; delete such folders when no reader needs them.

    With ``skip_empty`` an empty result leaves the previous table in place.
    ``bucket_by`` keeps rows of equal keys together in as many ``buckets``;
    read such a table with :func:`read_buckets`.  Returns whether the table was
    replaced.
    """
    spark = df.sparkSession
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = path.rstrip("/")
    made, old = new_path(f"{path}.new-{uuid.uuid4().hex}"), new_path(path)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        if bucket_by:
            name = f"made_{uuid.uuid4().hex}"
            df.repartition(buckets, *bucket_by).write.partitionBy(
                *partition_by or []).bucketBy(buckets, *bucket_by).saveAsTable(
                name, format="parquet", path=made.toString())
            spark.sql(f"DROP TABLE {name}")   # the files stay
        else:
            df.write.partitionBy(*partition_by or []).parquet(made.toString())
        if skip_empty and spark.read.schema(df.schema).parquet(
                made.toString()).isEmpty():
            return False
        kept = new_path(f"{path}.replaced-{time.time_ns()}")
        had_table = fs.exists(old)
        if had_table and not fs.rename(old, kept):
            raise OSError(f"cannot rename {path}")
        if not fs.rename(made, old):
            if had_table:
                fs.rename(kept, old)
            raise OSError(f"cannot rename {made}")
        return True
    finally:
        fs.delete(made, True)


def read_buckets(spark: SparkSession, path: str, bucket_by: list[str],
                 partition_by: list[str] | None = None, buckets: int = 64
                 ) -> DataFrame:
    """A table that :func:`replace_table` stored in buckets.  Grouping and
    joining by the bucket columns then needs no exchange of its rows."""
    files = spark.read.parquet(path)
    name = f"buckets_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in files.schema)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by \
        else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} "
              f"CLUSTERED BY ({', '.join(bucket_by)}) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def _table_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        return True
    # A dynamic partition overwrite leaves no marker: look for a bucket.
    return any(status.getPath().getName().startswith(BUCKET + "=")
               for status in fs.listStatus(hadoop_path))


def bucket_of(cols: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))


def merge_into(updates: DataFrame, path: str, keys: list[str],
               bucket_by: list[str] | None = None, buckets: int = 64) -> None:
    """Merge keyed rows into a bucketed Parquet table at ``path``: a new row
    replaces the stored row with its key.

    Rows of ``updates`` must already be unique on ``keys``.  ``bucket_by``
    (default ``keys``) chooses the hash buckets; bucketing by a coarse column
    such as a session keeps one session's rows together.  The merged buckets
    are checkpointed into the session's checkpoint folder before the
    overwrite, so the write never reads the files it replaces.
    """
    spark = updates.sparkSession
    if updates.isEmpty():
        return
    checkpoint_root(spark)
    merged = updates.withColumn(BUCKET, bucket_of(bucket_by or keys, buckets))
    if _table_exists(spark, path):
        touched = merged.select(BUCKET).distinct()
        kept = spark.read.parquet(path).join(touched, BUCKET, "left_semi") \
            .join(merged.select(*keys), keys, "left_anti")
        merged = kept.unionByName(merged).select(*merged.columns) \
            .checkpoint(eager=True)
    (merged.repartition(BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def read_merged(spark, path: str) -> DataFrame:
    """Read a table written by :func:`merge_into`, without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET)
