"""Time-bucketed sentiment aggregates.

All of these are ``groupBy`` aggregations: Spark combines partial aggregates
map-side before the shuffle, so a hot market sends one partial row per task
and bucket rather than its posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions import time as tf

HOURLY_KEYS = ["market_id", "subreddit", "window_hour"]


def label_count(label: str) -> Column:
    return F.count_if(F.col("sentiment") == label)


def hourly_activity_columns() -> list[Column]:
    """Row count, mean score and total upvotes of a bucket."""
    return [
        F.count(F.lit(1)).alias("post_count"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
    ]


def label_count_columns(prefix: str = "", suffix: str = "_count") -> list[Column]:
    """Positive, negative and neutral counts; 0 when a label is absent."""
    return [label_count(lbl).alias(f"{prefix}{lbl}{suffix}")
            for lbl in ("positive", "negative", "neutral")]


def engagement_sentiment(normalize: bool = False) -> Column:
    """Mean of upvotes x score, or, normalized, their sum over total upvotes."""
    product = F.col("upvotes") * F.col("sentiment_score")
    if normalize:
        return F.try_divide(F.sum(product), F.sum("upvotes"))
    return F.avg(product)


def with_window_hour(staged: DataFrame) -> DataFrame:
    return staged.withColumn("window_hour", tf.truncate_hour(F.col("post_timestamp")))


def hourly_sentiment(staged: DataFrame, normalize: bool = False) -> DataFrame:
    """Per market, subreddit and hour of post time: count, mean score, label
    counts, upvotes and the engagement-weighted score.  NULL keys form their
    own group; hours without posts have no row."""
    return (with_window_hour(staged)
            .groupBy(*HOURLY_KEYS)
            .agg(*hourly_activity_columns(), *label_count_columns(),
                 F.sum("upvotes").alias("total_upvotes"),
                 engagement_sentiment(normalize).alias("weighted_sentiment")))


def hourly_sentiment_normalized(staged: DataFrame) -> DataFrame:
    """Engagement-weighted hourly score divided by total upvotes."""
    product = F.col("upvotes") * F.col("sentiment_score")
    return (with_window_hour(staged)
            .groupBy(*HOURLY_KEYS)
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.count("upvotes").alias("upvoted_posts"),
                 F.sum("upvotes").alias("total_upvotes"),
                 F.sum(product).alias("_weighted_sum"))
            .withColumn("weighted_sentiment_normalized",
                        F.try_divide(F.col("_weighted_sum"), F.col("total_upvotes")))
            .drop("_weighted_sum"))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Per market and day over the hourly buckets: summed counters, the plain
    mean of the hourly means (each bucket weighs the same) and their sample
    standard deviation (NULL for one bucket)."""
    return (hourly
            .withColumn("summary_date", tf.truncate_day(F.col("window_hour")))
            .groupBy("market_id", "summary_date")
            .agg(F.sum("post_count").alias("total_posts"),
                 F.avg("avg_sentiment_score").alias("daily_avg_sentiment"),
                 F.sum("positive_count").alias("total_positive"),
                 F.sum("negative_count").alias("total_negative"),
                 F.sum("neutral_count").alias("total_neutral"),
                 F.sum("total_upvotes").alias("total_upvotes"),
                 F.stddev_samp("avg_sentiment_score").alias("sentiment_volatility")))


def daily_rollup_over_posts(staged: DataFrame) -> DataFrame:
    """Daily summary whose mean and volatility are taken over posts."""
    return (staged
            .withColumn("summary_date", tf.truncate_day(F.col("post_timestamp")))
            .groupBy("market_id", "summary_date")
            .agg(F.count(F.lit(1)).alias("total_posts"),
                 F.avg("sentiment_score").alias("daily_avg_sentiment"),
                 F.stddev_samp("sentiment_score").alias("sentiment_volatility"),
                 *label_count_columns("total_", ""),
                 F.sum("upvotes").alias("total_upvotes")))


def market_hours(staged: DataFrame) -> DataFrame:
    """Per market and hour over every subreddit: post count and mean score.

    Rows without a market or a post time are left out.  ``hour_seconds`` is the
    bucket as epoch seconds, for range frames over time.
    """
    return (with_window_hour(staged.filter(F.col("market_id").isNotNull()
                                           & F.col("post_timestamp").isNotNull()))
            .groupBy("market_id", "window_hour")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.avg("sentiment_score").alias("avg_sentiment_score"),
                 F.sum("sentiment_score").alias("score_sum"),
                 label_count("positive").alias("positive_count"))
            .withColumn("hour_seconds", tf.timestamp_to_seconds(F.col("window_hour"))))
