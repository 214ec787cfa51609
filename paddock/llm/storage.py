"""Intermediate tables and files in the cluster's shared folder.

Everything here goes below the folder that ``spark.checkpoint.dir`` names,
which every executor can read, so a lost executor never takes the only copy
of an intermediate result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import scratch_dir

_made: list[str] = []


def new_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a fresh folder for one run, with its file system's scheme."""
    folder = scratch_dir(spark, purpose)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    uri = path.getFileSystem(conf).makeQualified(path).toString()
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri[len("file:/"):].lstrip("/")
    _made.append(uri)
    return uri


def stored(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = (),
           folder: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Later steps read the files instead of computing ``df`` again, and Spark
    knows the table's real size when it plans the joins that follow.
    """
    spark = df.sparkSession
    path = folder or new_folder(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stored(spark: SparkSession) -> None:
    """Delete the folders that this process made through this module.

    Call it after the results that were built on them have been written.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(conf).delete(path, True)
