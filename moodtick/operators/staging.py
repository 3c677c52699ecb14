"""Staging: validate raw posts, keep one copy per post id, stage prices.

Collectors deliver the same post several times (restarts, overlapping
searches, replays).  Staging keeps the first-ingested copy of every id so all
marts count each post once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions import time as tf
from moodtick.functions.values import LABELS

STAGED_COLUMNS = [
    "post_id", "market_id", "subreddit", "text", "upvotes", "sentiment", "sentiment_score",
    "post_timestamp", "ingested_at", "pipeline_latency_seconds",
]


def is_valid_post() -> Column:
    """A post needs an id, a text (empty passes) and one of the three labels."""
    return (F.col("post_id").isNotNull() & F.col("text").isNotNull()
            & F.col("sentiment").isin(*LABELS))


def valid_posts(raw: DataFrame) -> DataFrame:
    """Raw rows that staging accepts.  Runs before deduplication."""
    return raw.filter(is_valid_post())


def first_ingested_order() -> list[Column]:
    """Preference among copies of one post id: earliest raw ``ingested_at``
    (NULL last), then the remaining columns, so the survivor is deterministic."""
    return [F.col(c).asc_nulls_last() for c in (
        "ingested_at", "market_id", "subreddit", "text", "upvotes", "timestamp", "sentiment",
        "sentiment_score")]


def first_ingested_key() -> Column:
    """The copy preference of :func:`first_ingested_order` as one struct:
    ``min`` of it over a group is the copy staging keeps.  Each field is
    preceded by its NULL flag, so NULLs sort last as in the ordering."""
    fields = []
    for c in ("ingested_at", "market_id", "subreddit", "text", "upvotes", "timestamp",
              "sentiment", "sentiment_score"):
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def keep_first_ingested(posts: DataFrame, rank_col: str | None = None) -> DataFrame:
    """One row per ``post_id``: the first-ingested copy.

    ``row_number() == 1`` lets the optimizer insert a partial top-1 before the
    shuffle, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy("post_id").orderBy(*first_ingested_order())
    ranked = posts.withColumn("_copy_rank", F.row_number().over(w))
    kept = ranked.filter(F.col("_copy_rank") == 1)
    if rank_col:
        return kept.withColumnRenamed("_copy_rank", rank_col)
    return kept.drop("_copy_rank")


def to_staged_columns(posts: DataFrame) -> DataFrame:
    """Raw columns to the staged layout with whole-second UTC timestamps."""
    return posts.select(
        "post_id", "market_id", "subreddit", "text", "upvotes", "sentiment", "sentiment_score",
        tf.epoch_to_timestamp(F.col("timestamp")).alias("post_timestamp"),
        tf.epoch_to_timestamp(F.col("ingested_at")).alias("ingested_at"),
        tf.ingest_latency(F.col("timestamp"), F.col("ingested_at"))
        .alias("pipeline_latency_seconds"),
    )


def staged_posts(raw: DataFrame) -> DataFrame:
    """Valid, unique posts with timestamps and ingest latency."""
    return to_staged_columns(keep_first_ingested(valid_posts(raw)))


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Raw prices with whole-second and hourly timestamps; the ask is dropped."""
    return raw_prices.select(
        "market_id", "market_title",
        tf.epoch_to_timestamp(F.col("timestamp")).alias("price_timestamp"),
        tf.epoch_hour(F.col("timestamp")).alias("price_hour"),
        "yes_bid", "volume",
    )


def rejection_reason() -> Column:
    """The first validation rule a raw post fails, NULL when it passes."""
    return (F.when(F.col("post_id").isNull(), F.lit("null_post_id"))
            .when(F.col("text").isNull(), F.lit("null_text"))
            .when(~F.coalesce(F.col("sentiment").isin(*LABELS), F.lit(False)),
                  F.lit("bad_label")))
