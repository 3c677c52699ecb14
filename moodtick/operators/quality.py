"""Data-quality operators: quarantines, replay accounting, compaction and
late-data revisions.

Everything here is a filter, a projection or a ``groupBy`` over the raw
tables, so each job is one or two shuffles with map-side partial
aggregation; a hot ingest day or post id is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions import time as tf
from moodtick.operators import aggregates, staging
from moodtick.operators.joins import broadcast_if_small

RAW_POST_COLUMNS = ["post_id", "market_id", "subreddit", "text", "upvotes", "timestamp",
                    "ingested_at", "sentiment", "sentiment_score"]
RAW_PRICE_COLUMNS = ["market_id", "market_title", "yes_bid", "yes_ask", "volume", "timestamp"]


def invalid_posts(raw: DataFrame) -> DataFrame:
    """Raw posts staging rejects, copies included, with the first failed rule."""
    return (raw.select(*RAW_POST_COLUMNS, staging.rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def price_rejection_reason(tracked_flag: Column) -> Column:
    """First failed price check: unknown contract, a missing value, a price
    outside [0, 1], or a bid above the ask.  A zero price passes."""
    missing = (F.col("yes_bid").isNull() | F.col("yes_ask").isNull() | F.col("volume").isNull()
               | F.col("timestamp").isNull())
    out_of_range = ((F.col("yes_bid") < 0) | (F.col("yes_bid") > 1)
                    | (F.col("yes_ask") < 0) | (F.col("yes_ask") > 1))
    return (F.when(~tracked_flag, F.lit("untracked_ticker"))
            .when(missing, F.lit("missing_value"))
            .when(out_of_range, F.lit("out_of_range"))
            .when(F.col("yes_bid") > F.col("yes_ask"), F.lit("crossed")))


def bad_prices(raw_prices: DataFrame, tracked: DataFrame) -> DataFrame:
    """Raw price rows that fail a check, copies included, with the reason.

    The contract list is configuration-sized and broadcast after a size
    check, so price rows are never shuffled for the lookup.
    """
    tickers = broadcast_if_small(tracked.select(F.col("ticker").alias("market_id")).distinct()
                                 .withColumn("_tracked", F.lit(True)))
    flagged = raw_prices.join(tickers, "market_id", "left")
    tracked_flag = F.coalesce(F.col("_tracked"), F.lit(False))
    return (flagged.select(*RAW_PRICE_COLUMNS, price_rejection_reason(tracked_flag).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def with_ingest_date(raw: DataFrame) -> DataFrame:
    """Add the UTC calendar date of the raw ``ingested_at`` epoch."""
    return raw.withColumn("ingest_date", tf.epoch_date(F.col("ingested_at")))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Per ingest day: raw rows, exact replays and rows repeating an id.

    Rows are first collapsed to distinct rows with their multiplicity
    (grouping treats NULLs as equal), then to distinct ids per day; both
    steps aggregate partially before their shuffle.
    """
    dated = with_ingest_date(raw)
    copies = dated.groupBy("ingest_date", *RAW_POST_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = (copies.groupBy("ingest_date", "post_id")
              .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    with_id = F.col("post_id").isNotNull()
    return (per_id.groupBy("ingest_date")
            .agg(F.sum("rows").alias("raw_rows"),
                 (F.sum("rows") - F.sum("distinct_rows")).alias("duplicate_rows"),
                 (F.coalesce(F.sum(F.when(with_id, F.col("rows"))), F.lit(0))
                  - F.count_if(with_id)).alias("repeat_id_rows")))


def compacted_posts(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all nine columns, NULLs equal), with its
    ingest date for partitioning."""
    return with_ingest_date(raw.select(*RAW_POST_COLUMNS).dropDuplicates())


def ingested_by(raw: DataFrame, cutoff: float) -> DataFrame:
    """Raw rows ingested at or before ``cutoff``; the filter reaches the scan."""
    return raw.filter(F.col("ingested_at").isNotNull() & (F.col("ingested_at") <= cutoff))


def hourly_sentiment_as_of(raw: DataFrame, cutoff: float) -> DataFrame:
    """Hourly sentiment computed only from posts ingested by ``cutoff``."""
    return aggregates.hourly_sentiment(staging.staged_posts(ingested_by(raw, cutoff)))


def hourly_revisions(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Hourly buckets that differ between two versions of the hourly table.

    A full outer join on the bucket keys with NULL-safe equality; both sides
    are already aggregated, so the join moves buckets, not posts.
    """
    b = before.select(*[F.col(k).alias(f"b_{k}") for k in aggregates.HOURLY_KEYS],
                      F.col("post_count").alias("posts_before"),
                      F.col("avg_sentiment_score").alias("avg_before"))
    a = after.select(*[F.col(k).alias(f"a_{k}") for k in aggregates.HOURLY_KEYS],
                     F.col("post_count").alias("posts_after"),
                     F.col("avg_sentiment_score").alias("avg_after"))
    cond = None
    for k in aggregates.HOURLY_KEYS:
        term = F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}"))
        cond = term if cond is None else cond & term
    joined = b.join(a, cond, "full_outer")
    in_before = F.col("posts_before").isNotNull()
    in_after = F.col("posts_after").isNotNull()
    avg_moved = ~F.coalesce(F.abs(F.col("avg_after") - F.col("avg_before")) <= tolerance,
                            F.col("avg_after").eqNullSafe(F.col("avg_before")))
    changed = (~in_before | ~in_after | (F.col("posts_before") != F.col("posts_after"))
               | avg_moved)
    return joined.filter(changed).select(
        *[F.when(in_after, F.col(f"a_{k}")).otherwise(F.col(f"b_{k}")).alias(k)
          for k in aggregates.HOURLY_KEYS],
        F.coalesce(F.col("posts_before"), F.lit(0).cast("long")).alias("posts_before"),
        F.coalesce(F.col("posts_after"), F.lit(0).cast("long")).alias("posts_after"),
        "avg_before", "avg_after")


def republished_posts(decoded_posts: DataFrame) -> DataFrame:
    """Post ids carried by two or more topic records, with first and last
    delivery and the upvote change between them.

    ``min``/``max`` over a (broker_ts, partition, offset, upvotes) struct pick
    the earliest and latest record in one partial aggregation, so a post
    delivered millions of times is still one row per task before the shuffle.
    """
    order = F.struct("broker_ts", "topic_partition", "topic_offset", "upvotes")
    return (decoded_posts.filter(F.col("post_id").isNotNull())
            .groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min(order).alias("_first"), F.max(order).alias("_last"),
                 F.count_distinct("market_id").alias("markets"))
            .filter(F.col("records") >= 2)
            .select("post_id", "records",
                    F.col("_first.broker_ts").alias("first_broker_ts"),
                    F.col("_last.broker_ts").alias("last_broker_ts"),
                    "markets",
                    (F.col("_last.upvotes") - F.col("_first.upvotes")).alias("upvote_gain")))
