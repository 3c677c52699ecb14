"""Batch scans of the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moodtick import schemas
from moodtick.sources.sinks import path_exists


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a data root: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema; filters and projections
    applied later are pushed into the scan by the optimizer."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the known tables below ``root``."""
    return read_raw(spark, table_path(root, name), schemas.TABLES[name])


def register_batches(spark: SparkSession, name: str, path: str, schema: T.StructType,
                     above: list[str] = ()) -> DataFrame:
    """Make a catalog table of the micro-batches below ``path`` and read it.

    ``above`` names the folder levels over ``batch=<id>``.  The table is external:
    registering it again, as after new batches, leaves the files alone."""
    levels = [*above, "batch bigint"]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({', '.join([*columns, *levels])}) USING parquet "
              f"PARTITIONED BY ({', '.join(level.split()[0] for level in levels)}) LOCATION '{path}'")
    if path_exists(spark, path):  # nothing is there before the first batch
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*schema.fieldNames())


def raw_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_posts")


def raw_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_prices")


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def tracked_contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_contracts")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon")


def search_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses")


def quote_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_responses")


def broker_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "broker_records")
