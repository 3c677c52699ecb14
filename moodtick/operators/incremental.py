"""Incremental maintenance of the staged and hourly tables.

Both tables are Parquet folders partitioned so a batch of new raw rows
rewrites only the partitions it touches (Spark's dynamic partition
overwrite), never the whole table:

* the upsertable staged table is partitioned by a hash bucket of
  ``post_id`` and keeps the two raw columns staging orders copies by, so a
  merge picks exactly the copy a full rebuild would;
* the hourly table is partitioned by the bucket's epoch hour.

Rows read from a table are written to the shared checkpoint folder
before that table is overwritten, so the write never depends on files it is
replacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick import schemas
from moodtick.functions import time as tf
from moodtick.operators import aggregates, staging
from moodtick.operators.joins import broadcast_if_small
from moodtick.session import freeze

ID_BUCKETS = 64
BUCKET_COLUMN = "id_bucket"
HOUR_COLUMN = "hour_key"

# Staging orders copies of an id by the raw epochs, which the staged layout
# only keeps rounded; the upsertable table carries them along.
KEY_COLUMNS = ["raw_ingested_at", "raw_timestamp"]
UPSERT_SCHEMA = T.StructType(schemas.STAGED_POSTS.fields + [
    T.StructField("raw_ingested_at", T.DoubleType()),
    T.StructField("raw_timestamp", T.DoubleType()),
    T.StructField(BUCKET_COLUMN, T.IntegerType())])
# False on the one row that holds the place of a partition without rows.
PRESENT = "present"
HOURLY_TABLE_SCHEMA = T.StructType(schemas.HOURLY_SENTIMENT.fields + [
    T.StructField(PRESENT, T.BooleanType()), T.StructField(HOUR_COLUMN, T.LongType())])


def id_bucket(post_id: Column, buckets: int = ID_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(post_id), F.lit(buckets)).cast("int")


def staged_with_keys(raw: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Staged posts plus the raw ordering epochs and the id bucket."""
    return _staged_keyed(staging.keep_first_ingested(staging.valid_posts(raw)), buckets)


def _staged_keyed(kept: DataFrame, buckets: int) -> DataFrame:
    staged = kept.select(
        "*", tf.epoch_to_timestamp(F.col("timestamp")).alias("post_timestamp"),
        tf.epoch_to_timestamp(F.col("ingested_at")).alias("_ingested_ts"),
        tf.ingest_latency(F.col("timestamp"), F.col("ingested_at"))
        .alias("pipeline_latency_seconds"))
    return staged.select(
        "post_id", "market_id", "subreddit", "text", "upvotes", "sentiment", "sentiment_score",
        "post_timestamp", F.col("_ingested_ts").alias("ingested_at"), "pipeline_latency_seconds",
        F.col("ingested_at").alias("raw_ingested_at"), F.col("timestamp").alias("raw_timestamp"),
        id_bucket(F.col("post_id"), buckets).alias(BUCKET_COLUMN))


def _keyed_order() -> list[Column]:
    """Staging's copy preference expressed on the upsertable columns."""
    return [F.col(c).asc_nulls_last() for c in (
        "raw_ingested_at", "market_id", "subreddit", "text", "upvotes", "raw_timestamp",
        "sentiment", "sentiment_score")]


def write_staged_table(raw: DataFrame, path: str, buckets: int = ID_BUCKETS) -> None:
    """Build the upsertable staged table from raw posts, replacing ``path``."""
    staged_with_keys(raw, buckets).write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(path)


def read_staged_table(spark: SparkSession, path: str) -> DataFrame:
    """The staged rows of an upsertable table, in the staged layout."""
    return (spark.read.schema(UPSERT_SCHEMA).parquet(path)
            .select(*staging.STAGED_COLUMNS))


def merge_staged(spark: SparkSession, path: str, batch_raw: DataFrame,
                 buckets: int = ID_BUCKETS) -> int:
    """Upsert a batch of raw posts into the staged table at ``path``.

    Valid batch rows are staged among themselves, then compared per id with
    the table's row: a new id is inserted, and a batch row staging prefers
    replaces the stored one (on a tie the stored row stays).  Only id
    buckets where a batch row won are rewritten, so merging the same batch
    again writes nothing.  Returns the number of rewritten buckets.
    """
    incoming = staged_with_keys(batch_raw, buckets)
    stored = spark.read.schema(UPSERT_SCHEMA).parquet(path)
    # Only buckets the batch reaches are read; the semi-join on the partition
    # column lets dynamic partition pruning skip the rest of the table.  The
    # bucket lists hold at most ``buckets`` rows, so they are broadcast.
    reached = incoming.select(BUCKET_COLUMN).distinct()
    stored = stored.join(F.broadcast(reached), BUCKET_COLUMN, "left_semi")
    both = (stored.withColumn("_from_batch", F.lit(False))
            .unionByName(incoming.withColumn("_from_batch", F.lit(True))))
    w = Window.partitionBy("post_id").orderBy(*_keyed_order(), F.col("_from_batch").asc())
    merged = (both.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)
              .drop("_pick"))
    merged = freeze(merged, "staged-merge")
    changed = (merged.filter(F.col("_from_batch")).select(BUCKET_COLUMN).distinct())
    rewrite = merged.join(F.broadcast(changed), BUCKET_COLUMN, "left_semi").drop("_from_batch")
    count = changed.count()
    if count:
        (rewrite.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET_COLUMN).parquet(path))
    return count


def hour_key(window_hour: Column) -> Column:
    return F.floor(tf.timestamp_to_seconds(window_hour) / tf.SECONDS_PER_HOUR).cast("long")


def write_parts(rows: DataFrame, path: str, part: str, touched: DataFrame | None = None) -> None:
    """Write a table partitioned by column ``part``: whole, or only the ``touched`` parts.

    A touched part without rows keeps one row that is not ``present``, so that its old
    rows don't survive; :func:`read_parts` leaves it out.  Rows are dealt by part first,
    large parts over several tasks, so that each part gets few files."""
    rows = rows.withColumn(PRESENT, F.lit(True))
    if touched is not None:
        rows = rows.unionByName(touched.select(part).distinct().withColumn(PRESENT, F.lit(False)),
                                allowMissingColumns=True)
    (rows.hint("rebalance", F.col(part)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if touched is None else "dynamic").partitionBy(part).parquet(path))


def read_parts(spark: SparkSession, path: str, schema: T.StructType, part: str, kind: str) -> DataFrame:
    """The rows of a table of :func:`write_parts`, with the partition column last."""
    full = T.StructType([*schema.fields]).add(PRESENT, "boolean").add(part, kind)
    return spark.read.schema(full).parquet(path).where(PRESENT).drop(PRESENT)


def write_hourly_table(hourly: DataFrame, path: str) -> None:
    """Write an hourly sentiment table partitioned by hour, replacing ``path``."""
    write_parts(hourly.withColumn(HOUR_COLUMN, hour_key(F.col("window_hour"))), path, HOUR_COLUMN)


def read_hourly_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path, schemas.HOURLY_SENTIMENT, HOUR_COLUMN, "long").drop(HOUR_COLUMN)


def match_keys(df: DataFrame, keys: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi- or anti-join ``df`` with ``keys`` on ``columns``, NULLs equal.

    The key side's columns are renamed first, so frames derived from the
    same source can be matched without ambiguity.
    """
    renamed = keys.select(*[F.col(c).alias(f"_k_{c}") for c in columns])
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, how)


def _bucket_keys(staged: DataFrame) -> DataFrame:
    return aggregates.with_window_hour(staged).select(*aggregates.HOURLY_KEYS)


def touched_buckets(old_raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Hourly buckets whose staged posts change when ``batch`` joins ``old_raw``.

    Staging works per post id, so only ids carried by valid batch rows can
    move: their staged row before and after the batch gives every bucket a
    post enters, leaves or changes in.  Of the old copies only the one that was kept
    can still win, so the old rows are read once.
    """
    ids = staging.valid_posts(batch).select("post_id").distinct()
    held = staging.keep_first_ingested(staging.valid_posts(old_raw.join(ids, "post_id", "left_semi")))
    before = staging.to_staged_columns(held)
    after = staging.staged_posts(held.unionByName(batch))
    return _bucket_keys(before).unionByName(_bucket_keys(after)).distinct()


def recompute_buckets(raw: DataFrame, buckets: DataFrame) -> DataFrame:
    """Hourly rows of the given buckets computed from scratch over ``raw``.

    A post's staged row is one of its valid raw rows, so the posts of a
    bucket are among the ids with a valid raw row in it; only those ids are
    staged and aggregated.
    """
    keys = broadcast_if_small(buckets)
    valid = aggregates.with_window_hour(
        staging.valid_posts(raw).withColumn("post_timestamp",
                                            tf.epoch_to_timestamp(F.col("timestamp"))))
    in_bucket = match_keys(valid, keys, aggregates.HOURLY_KEYS, "left_semi")
    ids = in_bucket.select("post_id").distinct()
    staged = aggregates.with_window_hour(
        staging.staged_posts(raw.join(ids, "post_id", "left_semi")))
    staged = match_keys(staged, keys, aggregates.HOURLY_KEYS, "left_semi").drop("window_hour")
    return aggregates.hourly_sentiment(staged)


def refresh_hourly(spark: SparkSession, path: str, old_raw: DataFrame, batch: DataFrame,
                   touched: DataFrame | None = None) -> int:
    """Bring the hourly table at ``path`` (built from ``old_raw``) up to date
    with ``batch``, rewriting only the hour partitions of touched buckets.

    ``touched`` are these buckets where the caller knows them already.  Returns the
    number of rewritten hour partitions.
    """
    if touched is None:
        touched = freeze(touched_buckets(old_raw, batch), "touched-buckets")
    fresh = recompute_buckets(old_raw.unionByName(batch), touched)
    hours = touched.select(hour_key(F.col("window_hour")).alias(HOUR_COLUMN)).distinct()
    stored = read_parts(spark, path, schemas.HOURLY_SENTIMENT, HOUR_COLUMN, "long")
    stored = match_keys(stored, broadcast_if_small(hours), [HOUR_COLUMN], "left_semi")
    kept = match_keys(stored, broadcast_if_small(touched), aggregates.HOURLY_KEYS, "left_anti")
    content = freeze(kept.drop(HOUR_COLUMN).unionByName(fresh)
                     .withColumn(HOUR_COLUMN, hour_key(F.col("window_hour"))), "hourly-refresh")
    rewritten = hours.count()
    if rewritten:
        write_parts(content, path, HOUR_COLUMN, hours)
    return rewritten
