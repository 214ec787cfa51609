"""Readers: landed tables, JSON records and payloads, CSV and literal tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.sources.schemas import TABLES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one landed Parquet table with its declared schema.

    Column pruning and filters are pushed into the scan by Catalyst, so only
    the columns a query uses are read.
    """
    return (spark.read.schema(schema or TABLES[name])
            .parquet(table_path(data_dir, name)))


def stream_records(spark: SparkSession, folder: str, schema: T.StructType,
                   required: tuple[str, ...]) -> DataFrame:
    """Landed JSON responses as a stream: one row for each record.

    A file holds a list of records or a single one.  ``file`` is its name and
    ``record`` the place in its list, counted from 1 over all elements.
    Elements that are no objects, or lack a ``required`` field or have null
    there, give no row, and neither does a file that is not complete JSON.
    """
    files = spark.readStream.schema("value string").option(
        "wholetext", True).text(folder)
    body = F.col("value")
    items = F.when(F.json_array_length(body).isNotNull(), F.from_json(
        body, T.ArrayType(T.StringType()))).when(
        F.json_object_keys(body).isNotNull(), F.array(body))
    rows = files.select(F.col("_metadata.file_name").alias("file"),
                        F.posexplode(items).alias("record", "_item")) \
        .where(F.json_object_keys("_item").isNotNull())
    return expand_payloads(rows, "_item", schema, required).select(
        "file", (F.col("record") + 1).cast("long").alias("record"),
        *schema.fieldNames())


def parse_payload(body: str | Column, schema: T.StructType,
                  required: tuple[str, ...] = ()) -> Column:
    """The records in a JSON text, as an array.

    A list of objects gives its elements and a single object that has all
    ``required`` fields gives one; any other text gives null.  A whole number
    may be written with a fraction of zero.
    """
    body = F.col(body) if isinstance(body, str) else body
    whole = (T.LongType, T.IntegerType)
    loose = T.StructType([T.StructField(f.name, T.DecimalType(38, 10))
                          if isinstance(f.dataType, whole) else f
                          for f in schema.fields])
    # Wrapping keeps a list of other things than objects apart from records.
    raw = F.from_json(body, T.ArrayType(T.StringType()))
    is_list = F.json_array_length(body).isNotNull() & ~F.exists(
        F.coalesce(raw, F.array()), lambda x: x.isNull()
        | F.json_object_keys(x).isNull())
    keys = F.json_object_keys(body)
    is_record = F.coalesce(F.size(F.array_except(F.array(
        *[F.lit(r) for r in required]).cast("array<string>"), keys)) == 0,
        F.lit(False))
    records = F.when(is_list, F.from_json(body, T.ArrayType(loose))).when(
        is_record, F.array(F.from_json(body, loose)))
    return F.transform(records, lambda r: F.struct(*[
        r[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]))


def expand_payloads(df: DataFrame, body: str | Column,
                    schema: T.StructType, required: tuple[str, ...] = ()
                    ) -> DataFrame:
    """One row per record found in a JSON text column (:func:`parse_payload`),
    appended to the other columns of ``df``; records in which a ``required``
    field is null are left out."""
    out = df.withColumn("_record", F.explode(parse_payload(
        body, schema, required))).select(*df.columns, "_record.*")
    for name in required:
        out = out.filter(F.col(name).isNotNull())
    return out


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             broken: str = "broken_line") -> DataFrame:
    """Read CSV with a header line of the plain column names, as
    :func:`paddock.sources.write_csv` has it.

    A line with a missing or surplus field, or a value that does not fit its
    column, has its text in the column ``broken`` and null in all others.
    Whole numbers may be written with a fraction of zero (``1.0``), arrays are
    JSON text, and an empty text comes back as null.
    """
    whole = (T.LongType, T.IntegerType)

    def written(kind: T.DataType) -> T.DataType:
        if isinstance(kind, whole):
            return T.DecimalType(38, 10)
        return T.StringType() if isinstance(kind, T.ArrayType) else kind

    fields = [T.StructField(f.name, written(f.dataType)) for f in schema]
    fields.append(T.StructField(broken, T.StringType()))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    line = F.col("value")
    # A reader of CSV files would check only the columns that a query uses.
    raw = spark.read.text(path).where(
        (line != "") & (line != ",".join(schema.fieldNames()))).select(
        F.from_csv(line, ddl, {"columnNameOfCorruptRecord": broken,
                               "timestampFormat": TIMESTAMP_FORMAT})
        .alias("row"))
    columns, fits = [], F.col("row")[broken].isNull()
    for f in schema:
        value = F.col("row")[f.name]
        if isinstance(f.dataType, T.ArrayType):
            value = F.from_json(value, f.dataType)
        columns.append(F.when(fits, value.cast(f.dataType)).alias(f.name))
    return raw.select(*columns, F.col("row")[broken].alias(broken))


def literal_table(spark: SparkSession, rows: list,
                  schema: T.StructType | str) -> DataFrame:
    """A small constant table, e.g. a selector list or an empty fallback."""
    return spark.createDataFrame(rows, schema)


def query_frames(spark: SparkSession, query: str,
                 frames: dict[str, DataFrame]) -> DataFrame:
    """The result of one SQL query in which ``frames`` are tables.

    The names hold within the query only: no view is left in the session, and
    views of the session with other names can be used beside them.
    """
    named = {f"frame{i}": df for i, df in enumerate(frames.values())}
    tables = ", ".join(f"`{name}` AS (SELECT * FROM {{{own}}})"
                       for name, own in zip(frames, named))
    text = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {tables} (\n{text}\n)" if frames else text,
                     **named)
