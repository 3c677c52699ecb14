"""Table maintenance jobs: model refresh, exports, quarantines, replay
accounting, compaction, backtest snapshots and incremental refreshes.

Jobs that write take the output location as an argument; the ``*_report``
functions write below the session's shared checkpoint folder and return
what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick import schemas
from moodtick.operators import aggregates, incremental, quality, staging
from moodtick.plans import marts
from moodtick.session import freeze, job_folder
from moodtick.sources import broker, sinks, tables

# Backtests and late-data measurements freeze the raw tables at this ingest
# time: 2026-02-01 00:00 UTC.
DEFAULT_CUTOFF = 1769904000.0

QUARANTINED_POSTS = T.StructType(schemas.RAW_POSTS.fields
                                 + [T.StructField("reason", T.StringType())])
QUARANTINED_PRICES = T.StructType(schemas.RAW_PRICES.fields
                                  + [T.StructField("reason", T.StringType())])
COMPACTED_POSTS = T.StructType(schemas.RAW_POSTS.fields
                               + [T.StructField("ingest_date", T.DateType())])
MART_NAMES = ("daily_summary", "anomaly_flags", "sentiment_vs_price")


def build_marts(spark: SparkSession, raw_posts: DataFrame, raw_prices: DataFrame,
                warehouse: str, database: str = sinks.MARTS_DATABASE) -> DataFrame:
    """Full refresh of the five reporting models.

    ``staged_posts`` and ``hourly_sentiment`` are published as views over the
    raw tables; the three marts are rebuilt as tables of ``database`` (kept
    under ``warehouse``), each replaced whole.  The hourly table is
    written once to the shared folder and feeds all three marts and the counts, so raw
    posts are staged once per refresh.  Returns one row per model with its row count.
    """
    staged = staging.staged_posts(raw_posts)
    hourly = aggregates.hourly_sentiment(staged)
    sinks.materialize(staged, "staged_posts", "view")
    sinks.materialize(hourly, "hourly_sentiment", "view")
    sinks.ensure_database(spark, database, warehouse)
    frozen = freeze(hourly, "hourly-sentiment")
    sizes = frozen.agg(F.coalesce(F.sum("post_count"), F.lit(0)), F.count(F.lit(1))).first()
    counts = [("staged_posts", sizes[0]), ("hourly_sentiment", sizes[1])]
    for name, frame in marts.mart_frames(frozen, raw_prices).items():
        qualified = sinks.materialize(frame, name, "table", database)
        counts.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(counts, "model string, row_count bigint")


def build_marts_report(spark: SparkSession, root: str) -> DataFrame:
    warehouse = job_folder(spark, "warehouse", fresh=False)
    return build_marts(spark, tables.raw_posts(spark, root), tables.raw_prices(spark, root),
                       warehouse)


def export_marts_csv(spark: SparkSession, raw_posts: DataFrame, raw_prices: DataFrame,
                     folder: str) -> DataFrame:
    """Write each mart as a CSV folder with a header under ``folder``,
    replacing an earlier export; returns one row per mart with the number
    of data rows written, counted while writing."""
    hourly = freeze(aggregates.hourly_sentiment(staging.staged_posts(raw_posts)), "hourly-sentiment")
    written = []
    for name, frame in marts.mart_frames(hourly, raw_prices).items():
        written.append((name, sinks.export_csv(frame, f"{folder}/{name}")))
    return spark.createDataFrame(written, "mart string, row_count bigint")


def export_marts_csv_report(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "marts-csv", fresh=False)
    return export_marts_csv(spark, tables.raw_posts(spark, root), tables.raw_prices(spark, root),
                            folder)


def read_mart_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported mart back with its declared schema."""
    return sinks.read_csv_export(spark, f"{folder}/{name}", schemas.MART_SCHEMAS[name])


def quarantine_invalid_posts(raw: DataFrame, target: str) -> int:
    """Append the raw posts staging rejects, with their reason, to ``target``."""
    return sinks.append_rows(quality.invalid_posts(raw), target)


def quarantine_invalid_posts_report(spark: SparkSession, root: str) -> DataFrame:
    target = job_folder(spark, "quarantine-posts")
    quarantine_invalid_posts(tables.raw_posts(spark, root), target)
    return sinks.read_table_or_empty(spark, target, QUARANTINED_POSTS)


def quarantine_bad_prices(raw_prices: DataFrame, tracked: DataFrame, target: str) -> int:
    """Append the untrustworthy raw price rows, with their reason, to ``target``."""
    return sinks.append_rows(quality.bad_prices(raw_prices, tracked), target)


def quarantine_bad_prices_report(spark: SparkSession, root: str) -> DataFrame:
    target = job_folder(spark, "quarantine-prices")
    quarantine_bad_prices(tables.raw_prices(spark, root), tables.tracked_contracts(spark, root),
                          target)
    return sinks.read_table_or_empty(spark, target, QUARANTINED_PRICES)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest day: raw rows, exact replays and rows repeating an id."""
    return quality.duplicate_deliveries(tables.raw_posts(spark, root))


def compact_raw_posts(raw: DataFrame, target: str) -> int:
    """Rewrite raw posts without exact replays into ``target``, partitioned
    by ingest date; returns the rows written.  Rows are first dealt by date, large
    dates over several tasks, so each date gets few files of a good size."""
    dealt = quality.compacted_posts(raw).hint("rebalance", F.col("ingest_date"))
    return sinks.append_rows(dealt, target, partition_by=["ingest_date"])


def compact_raw_posts_report(spark: SparkSession, root: str) -> DataFrame:
    target = job_folder(spark, "raw-posts-compacted")
    compact_raw_posts(tables.raw_posts(spark, root), target)
    return sinks.read_table_or_empty(spark, target, COMPACTED_POSTS).select(
        *[f.name for f in COMPACTED_POSTS.fields])


def preview_prices_report(spark: SparkSession, root: str) -> DataFrame:
    """Any five raw price rows, as a quick look at the table."""
    return tables.raw_prices(spark, root).limit(5)


def hourly_sentiment_as_of_report(spark: SparkSession, root: str,
                                  cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Hourly sentiment as it stood at the ingest cutoff."""
    return quality.hourly_sentiment_as_of(tables.raw_posts(spark, root), cutoff)


def late_data_revisions(raw: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Hourly buckets revised by posts ingested after ``cutoff``."""
    before = quality.hourly_sentiment_as_of(raw, cutoff)
    after = aggregates.hourly_sentiment(staging.staged_posts(raw))
    return quality.hourly_revisions(before, after)


def late_data_revisions_report(spark: SparkSession, root: str) -> DataFrame:
    return late_data_revisions(tables.raw_posts(spark, root))


def republished_posts_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts published to the post topic more than once."""
    records = broker.read_topics(spark, broker.landed_source(root), [broker.POST_TOPIC])
    return quality.republished_posts(broker.decode_posts(records))


def upsert_staged_posts(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw posts into the upsertable staged table at
    ``target`` and return the table after the merge."""
    incremental.merge_staged(spark, target, batch)
    return incremental.read_staged_table(spark, target)


def incremental_hourly_refresh(spark: SparkSession, target: str, old_raw: DataFrame,
                               batch: DataFrame) -> DataFrame:
    """Refresh the hourly table at ``target`` (built from ``old_raw``) with a
    batch of late raw posts and return the table after the refresh."""
    incremental.refresh_hourly(spark, target, old_raw, batch)
    return incremental.read_hourly_table(spark, target)

