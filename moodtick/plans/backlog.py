"""Stored reporting models that take in a backlog without being rebuilt.

A store keeps the raw batches and all five models as files below one folder.  A batch
that arrives late, such as what an outage held back, is staged against the copies of
its own post ids; only the hours, days and markets that this changes are computed again
and rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick import schemas
from moodtick.functions import time as tf
from moodtick.operators import aggregates, anomalies, incremental
from moodtick.operators.incremental import HOUR_COLUMN, hour_key, match_keys, read_parts, write_parts
from moodtick.operators.joins import broadcast_if_small
from moodtick.plans.marts import sentiment_vs_price
from moodtick.session import freeze
from moodtick.sources import sinks

DAY, MARKET = "day", "market"


@dataclass(frozen=True)
class ModelStore:
    """The raw batches and the models below ``folder``."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def raw(self, spark: SparkSession, name: str, without: int | None = None) -> DataFrame:
        """The raw posts or prices of all batches but one."""
        schema = schemas.TABLES[name]
        rows = spark.read.schema(T.StructType([*schema.fields]).add("batch", "long")).parquet(self.path(name))
        kept = rows if without is None else rows.where(F.col("batch") != without)
        return kept.select(*schema.fieldNames())

    def staged_posts(self, spark: SparkSession) -> DataFrame:
        return incremental.read_staged_table(spark, self.path("staged_posts"))

    def hourly_sentiment(self, spark: SparkSession) -> DataFrame:
        return incremental.read_hourly_table(spark, self.path("hourly_sentiment"))

    def daily_summary(self, spark: SparkSession) -> DataFrame:
        return read_parts(spark, self.path("daily_summary"), schemas.DAILY_SUMMARY, DAY, "date").drop(DAY)

    def anomaly_flags(self, spark: SparkSession) -> DataFrame:
        return read_parts(spark, self.path("anomaly_flags"), schemas.ANOMALY_FLAGS, MARKET, "string").drop(MARKET)

    def sentiment_vs_price(self, spark: SparkSession) -> DataFrame:
        return read_parts(spark, self.path("sentiment_vs_price"), schemas.SENTIMENT_VS_PRICE, HOUR_COLUMN,
                          "long").drop(HOUR_COLUMN)


def _day(hour: str):
    return tf.utc_date(F.col(hour)).alias(DAY)


def _write_marts(spark: SparkSession, store: ModelStore, touched: DataFrame | None = None,
                 price_hours: DataFrame | None = None) -> None:
    """Compute the marts from the stored hourly table: whole, or only the days, markets and
    hours of the touched buckets and the hours with new prices."""
    hourly, raw_prices = store.hourly_sentiment(spark), store.raw(spark, "raw_prices")
    days = markets = hours = None
    by_day = hourly.withColumn(DAY, _day("window_hour"))
    by_market = hourly.withColumn(MARKET, F.col("market_id"))
    by_hour = hourly.withColumn(HOUR_COLUMN, hour_key(F.col("window_hour")))
    priced = raw_prices.withColumn(HOUR_COLUMN, hour_key(tf.epoch_hour(F.col("timestamp"))))
    if touched is not None:
        days = touched.select(_day("window_hour")).distinct()
        markets = touched.select(F.col("market_id").alias(MARKET)).distinct()
        hours = freeze(touched.select(hour_key(F.col("window_hour")).alias(HOUR_COLUMN))
                       .unionByName(price_hours).distinct(), "touched-hours")
        by_day = match_keys(by_day, broadcast_if_small(days), [DAY], "left_semi")
        by_market = match_keys(by_market, broadcast_if_small(markets), [MARKET], "left_semi")
        small = broadcast_if_small(hours)
        by_hour, priced = (match_keys(rows, small, [HOUR_COLUMN], "left_semi") for rows in (by_hour, priced))
    daily = aggregates.daily_rollup(by_day).withColumn(DAY, _day("summary_date"))
    write_parts(daily, store.path("daily_summary"), DAY, days)
    flags = anomalies.anomaly_flags(by_market).withColumn(MARKET, F.col("market_id"))
    write_parts(flags, store.path("anomaly_flags"), MARKET, markets)
    beside = sentiment_vs_price(by_hour, priced).withColumn(HOUR_COLUMN, hour_key(F.col("window_hour")))
    write_parts(beside, store.path("sentiment_vs_price"), HOUR_COLUMN, hours)


def build_store(spark: SparkSession, store: ModelStore, posts: DataFrame, prices: DataFrame) -> None:
    """Store raw posts and prices as batch 0 and build all five models from them."""
    sinks.write_batch(posts, 0, store.path("raw_posts"))
    sinks.write_batch(prices, 0, store.path("raw_prices"))
    incremental.write_staged_table(store.raw(spark, "raw_posts"), store.path("staged_posts"))
    incremental.write_hourly_table(aggregates.hourly_sentiment(store.staged_posts(spark)),
                                   store.path("hourly_sentiment"))
    _write_marts(spark, store)


def absorb_backlog(spark: SparkSession, store: ModelStore, batch_id: int, posts: DataFrame,
                   prices: DataFrame) -> bool:
    """Add a batch of raw posts and prices to the store; all models are then as if built from everything.

    ``batch_id``, above 0, names the batch: absorbing it again changes nothing, and a run
    that failed half-way is repeated.  Returns whether there was anything to do.
    """
    done = f"{store.path('absorbed')}/batch={batch_id}/_SUCCESS"
    if sinks.path_exists(spark, done):
        return False
    sinks.write_batch(posts, batch_id, store.path("raw_posts"))
    sinks.write_batch(prices, batch_id, store.path("raw_prices"))
    old, new = store.raw(spark, "raw_posts", without=batch_id), spark.read.schema(schemas.RAW_POSTS).parquet(
        f"{store.path('raw_posts')}/batch={batch_id}")
    touched = freeze(incremental.touched_buckets(old, new), "touched-buckets")
    incremental.merge_staged(spark, store.path("staged_posts"), new)
    incremental.refresh_hourly(spark, store.path("hourly_sentiment"), old, new, touched)
    price_hours = prices.select(hour_key(tf.epoch_hour(F.col("timestamp"))).alias(HOUR_COLUMN)).distinct()
    _write_marts(spark, store, touched, price_hours)
    sinks.write_batch(touched.limit(0), batch_id, store.path("absorbed"))
    return True


def store_overview(spark: SparkSession, store: ModelStore) -> DataFrame:
    """Per hourly row: posts and mean score, the hour's implied value, and whether it is flagged."""
    implied = store.sentiment_vs_price(spark).select("window_hour", "implied_expected_cuts").distinct()
    # As text, since posts without a time share an hour that is null.
    hour = F.coalesce(F.col("window_hour").cast("string"), F.lit("")).alias("hour")
    same = ["market_id", "hour", "avg_sentiment_score", "post_count"]
    flagged = (store.anomaly_flags(spark).select("market_id", hour, "avg_sentiment_score", "post_count").distinct()
               .withColumn("anomaly", F.lit(True)))
    return (store.hourly_sentiment(spark).select("*", hour).join(implied, "window_hour", "left")
            .join(flagged, same, "left")
            .select("market_id", "subreddit", "window_hour", "post_count", "avg_sentiment_score",
                    "implied_expected_cuts", F.coalesce("anomaly", F.lit(False)).alias("anomaly")))
