"""Sinks: topic publishing, append-only raw tables, published models, exports.

Writes always go through Spark's writers from the executors; nothing is
collected to the driver.  Raw-table appends from streams are keyed by batch
id, so a replayed micro-batch rewrites its own files instead of adding a
second copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick.sources.broker import to_records

MARTS_DATABASE = "marts"
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "escape": "\"",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists; a path without a scheme lies on the default file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


@dataclass(frozen=True)
class TopicSink:
    """Where published records go: a Kafka broker or a landing folder."""

    path: str | None = None
    kafka: dict = field(default_factory=dict)


def publish(messages: DataFrame, topic: str, sink: TopicSink) -> int:
    """Publish messages as JSON records to ``topic``; returns the record count.

    The count comes from an observation taken while writing, so the
    messages are computed once.
    """
    records = to_records(messages, topic)
    seen = Observation(f"published_{topic.replace('-', '_')}")
    records = records.observe(seen, F.count(F.lit(1)).alias("records"))
    if sink.kafka:
        (records.select("value").write.format("kafka").options(**sink.kafka)
         .option("topic", topic).save())
    else:
        (records.withColumn("published_at", F.current_timestamp())
         .write.mode("append").parquet(sink.path))
    return int(seen.get.get("records", 0))


def read_published(spark: SparkSession, sink: TopicSink, topic: str) -> DataFrame:
    """Records previously published to a landing folder (empty when none)."""
    schema = T.StructType([T.StructField("topic", T.StringType()),
                           T.StructField("value", T.BinaryType()),
                           T.StructField("published_at", T.TimestampType())])
    if not path_exists(spark, sink.path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink.path).filter(F.col("topic") == topic)


def append_rows(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append rows to a Parquet table and return how many were written."""
    seen = Observation("appended_rows")
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get.get("rows", 0))


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch under ``path/batch=<id>``, replacing any earlier
    attempt of the same batch, so replays never duplicate rows."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The number of the newest batch that :func:`write_batch` has finished."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found), default=None)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batches written by :func:`write_batch`, without the batch column."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(full).parquet(path).select(*[f.name for f in schema.fields])


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with a declared schema; empty when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def materialize(df: DataFrame, name: str, kind: str, database: str = MARTS_DATABASE) -> str:
    """Publish a model: ``kind="view"`` registers a temporary view,
    ``kind="table"`` replaces a table in ``database`` whole.  Returns the
    name to query it by."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return name
    if kind == "table":
        qualified = f"{database}.{name}"
        df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
        return qualified
    raise ValueError(f"unsupported kind {kind!r}")


def export_csv(df: DataFrame, path: str) -> int:
    """Write a CSV folder with a header line, replacing an earlier export;
    returns the data rows written, counted while writing.

    Nulls are written as ``\\N``, so outer spaces, quotes, line
    breaks and empty strings survive."""
    seen = Observation("exported_rows")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(seen.get.get("rows", 0))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
