"""Analytics over staged posts and hourly sentiment.

Window functions here always run over pre-aggregated rows (market hours,
hourly buckets, per-group term counts), never over raw posts, so a hot
market's window partition holds at most its hours.  Top-k rankings use
``row_number() <= k``, which Spark plans with a partial per-partition limit
before the shuffle, so a hot group ships at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.functions import text as txt
from moodtick.functions import time as tf
from moodtick.operators import aggregates, anomalies, staging
from moodtick.operators.joins import broadcast_if_small
from moodtick.plans.marts import hourly_sentiment_of, staged_posts_of
from moodtick.sources import tables


def _with_market_and_time(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("market_id").isNotNull() & F.col("post_timestamp").isNotNull())


def _top_k(df: DataFrame, partition: list[str], order: list[Column], k: int,
           rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def market_keywords(watchlist: DataFrame) -> DataFrame:
    """One row per watched market with its distinct keywords (a market listed
    twice gets the union of its lists), size-checked for broadcast: the
    watchlist is configuration."""
    merged = (watchlist.filter(F.col("market_id").isNotNull())
              .groupBy("market_id")
              .agg(F.array_distinct(F.flatten(F.collect_list("keywords"))).alias("keywords")))
    return broadcast_if_small(merged)


def watchlist_keyword_pruning(staged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched market and keyword: the market's posts that mention it and
    how many of them no other keyword of the market matched.

    A keyword with no sole matches only re-finds posts that its market's
    other keywords already find, so it can be dropped without losing a post;
    one with no matches finds nothing.  Each post explodes to its hits only,
    and the counts are one partial aggregation per (market, keyword).
    """
    keywords = market_keywords(watchlist)
    hits = (staged.filter(F.col("market_id").isNotNull()).join(keywords, "market_id")
            .select("market_id", txt.matching_phrases(F.col("text"), F.col("keywords"))
                    .alias("_hits"))
            .filter(F.size("_hits") > 0)
            .select("market_id", F.size("_hits").alias("_n"),
                    F.explode("_hits").alias("keyword")))
    counts = (hits.groupBy("market_id", "keyword")
              .agg(F.count(F.lit(1)).alias("matched_posts"),
                   F.count(F.when(F.col("_n") == 1, 1)).alias("sole_matches")))
    listed = (keywords.select("market_id", F.explode("keywords").alias("keyword"))
              .filter(F.col("keyword").isNotNull()))
    return (listed.join(counts, ["market_id", "keyword"], "left")
            .select("market_id", "keyword",
                    F.coalesce(F.col("matched_posts"), F.lit(0)).alias("matched_posts"),
                    F.coalesce(F.col("sole_matches"), F.lit(0)).alias("sole_matches"))
            .withColumn("redundant", F.col("sole_matches") == 0))


def keyword_daily_counts(staged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per market, watched keyword and day: posts mentioning it and their
    mean score.  Only matching keywords are exploded, so each post expands to
    its hits, not to its market's whole keyword list."""
    posts = _with_market_and_time(staged).join(market_keywords(watchlist), "market_id")
    hits = posts.select(
        "market_id", tf.utc_date(F.col("post_timestamp")).alias("post_date"),
        "sentiment_score",
        F.explode(txt.matching_phrases(F.col("text"), F.col("keywords"))).alias("keyword"))
    return (hits.groupBy("market_id", "keyword", "post_date")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.avg("sentiment_score").alias("avg_sentiment_score")))


def score_bin(score: Column) -> Column:
    """Bin b of a score, b/10 <= score < (b+1)/10, with 1.0 in bin 9.

    ``floor(score * 10)`` can be off by one where the product rounds across
    an integer, so the candidate is checked against the exact bounds.
    """
    guess = F.floor(score * 10).try_cast("int")
    lower = guess / F.lit(10.0)
    upper = (guess + 1) / F.lit(10.0)
    adjusted = (F.when(score < lower, guess - 1)
                .when(score >= upper, guess + 1).otherwise(guess))
    return F.when(score == 1.0, F.lit(9)).otherwise(adjusted)


def score_histogram(staged: DataFrame) -> DataFrame:
    """Per market, staged post scores in twenty bins of width 0.1."""
    binned = (staged.filter(F.col("market_id").isNotNull())
              .groupBy("market_id", score_bin(F.col("sentiment_score")).alias("bin"))
              .agg(F.count(F.lit(1)).alias("post_count")))
    market_total = F.sum("post_count").over(Window.partitionBy("market_id"))
    return binned.select("market_id", "bin", (F.col("bin") / F.lit(10.0)).alias("lower_bound"),
                         "post_count", (F.col("post_count") / market_total).alias("share"))


def rolling_24h_sentiment(staged: DataFrame, hours: int = 24) -> DataFrame:
    """Per market and hour with posts, sentiment over the trailing ``hours``
    hours (this hour included), every subreddit."""
    hourly = aggregates.market_hours(staged)
    w = (Window.partitionBy("market_id").orderBy("hour_seconds")
         .rangeBetween(-(hours - 1) * 3600, 0))
    posts = F.sum("post_count").over(w)
    return hourly.select(
        "market_id", "window_hour", posts.alias("posts_24h"),
        (F.sum("score_sum").over(w) / posts).alias("avg_sentiment_24h"),
        (F.sum("positive_count").over(w) / posts).alias("positive_share_24h"))


def hourly_sentiment_change(staged: DataFrame) -> DataFrame:
    """Hour-over-hour change between consecutive market hours with posts."""
    hourly = aggregates.market_hours(staged)
    w = Window.partitionBy("market_id").orderBy("window_hour")
    prev_hour = F.lag("window_hour").over(w)
    prev_avg = F.lag("avg_sentiment_score").over(w)
    return hourly.select(
        "market_id", "window_hour", "post_count", "avg_sentiment_score",
        prev_hour.alias("prev_window_hour"),
        tf.hours_between(prev_hour, F.col("window_hour")).alias("gap_hours"),
        (F.col("avg_sentiment_score") - prev_avg).alias("sentiment_change"))


def subreddit_divergence(hourly: DataFrame) -> DataFrame:
    """Per market and hour with two or more subreddits: the spread of their
    mean sentiments and the most positive subreddit (ties: smallest name)."""
    rows = hourly.filter(F.col("market_id").isNotNull() & F.col("subreddit").isNotNull()
                         & F.col("window_hour").isNotNull())
    top = F.min(F.struct((-F.col("avg_sentiment_score")).alias("neg"),
                         F.col("subreddit").alias("name")))
    return (rows.groupBy("market_id", "window_hour")
            .agg(F.count(F.lit(1)).alias("subreddits"),
                 F.min("avg_sentiment_score").alias("min_sentiment"),
                 F.max("avg_sentiment_score").alias("max_sentiment"),
                 top.alias("_top"))
            .filter(F.col("subreddits") >= 2)
            .select("market_id", "window_hour", "subreddits", "min_sentiment", "max_sentiment",
                    (F.col("max_sentiment") - F.col("min_sentiment")).alias("spread"),
                    F.col("_top.name").alias("top_subreddit")))


def subreddit_share_daily(staged: DataFrame) -> DataFrame:
    """Per market, day and subreddit: post count, share of the market's day
    and mean score."""
    counts = (_with_market_and_time(staged)
              .groupBy("market_id", tf.utc_date(F.col("post_timestamp")).alias("post_date"),
                       "subreddit")
              .agg(F.count(F.lit(1)).alias("post_count"),
                   F.avg("sentiment_score").alias("avg_sentiment_score")))
    day_total = F.sum("post_count").over(Window.partitionBy("market_id", "post_date"))
    return counts.select("market_id", "post_date", "subreddit", "post_count",
                         (F.col("post_count") / day_total).alias("share"),
                         "avg_sentiment_score")


def hour_of_day_profile(staged: DataFrame) -> DataFrame:
    """Per market and UTC hour of day over the whole history."""
    return (_with_market_and_time(staged)
            .groupBy("market_id", F.hour("post_timestamp").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.avg("sentiment_score").alias("avg_sentiment_score"),
                 F.avg("upvotes").alias("avg_upvotes"),
                 F.avg("pipeline_latency_seconds").alias("avg_latency_seconds")))


def crosspost_texts(staged: DataFrame) -> DataFrame:
    """Normal forms of text shared by two or more post ids.

    Staged ids are unique, so posts are counted as rows; markets and subreddits
    are few per text.  One aggregation with map-side partials thus does it all,
    and a text pasted into a third of all posts is one partial row per task.
    """
    forms = (staged.select(txt.normalized_text(F.col("text")).alias("normalized_text"),
                           "market_id", "subreddit", "post_timestamp")
             .filter(F.col("normalized_text") != ""))
    return (forms.groupBy("normalized_text")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.size(F.collect_set("market_id")).cast("long").alias("markets"),
                 F.size(F.collect_set("subreddit")).cast("long").alias("subreddits"),
                 F.min("post_timestamp").alias("first_post_timestamp"))
            .filter(F.col("posts") >= 2))


def all_markets_sentiment(staged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Hourly sentiment that credits a post to every watched market it is about.

    A post is about a market that watches its subreddit and one of whose keywords it
    mentions, whichever market claimed it; ``missed_posts`` counts those that another
    market, or none, had claimed.  Needed when a market joins the watchlist late.
    """
    routes = (watchlist.select(F.col("market_id").alias("_watcher"), "keywords",
                               F.explode(F.array_distinct("subreddits")).alias("subreddit"))
              .groupBy("_watcher", "subreddit")
              .agg(F.array_distinct(F.flatten(F.collect_list("keywords"))).alias("keywords")))
    about = (staged.join(broadcast_if_small(routes), "subreddit")
             .filter(txt.mentions_any(F.col("text"), F.col("keywords"))))
    return (aggregates.with_window_hour(about)
            .groupBy(F.col("_watcher").alias("market_id"), "subreddit", "window_hour")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.avg("sentiment_score").alias("avg_sentiment_score"),
                 F.count_if(~staged["market_id"].eqNullSafe(F.col("_watcher"))).alias("missed_posts")))


def relevance_rule_diff(staged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Posts whose relevance differs between the space-padded keyword rule
    and a word-boundary rule."""
    posts = (staged.filter(F.col("market_id").isNotNull())
             .join(market_keywords(watchlist), "market_id", "left"))
    keywords = F.coalesce(F.col("keywords"), F.array().cast("array<string>"))
    judged = posts.select(
        "post_id", "market_id",
        txt.mentions_any(F.col("text"), keywords, "space").alias("space_rule"),
        txt.mentions_any(F.col("text"), keywords, "word").alias("word_rule"))
    return judged.filter(F.col("space_rule") != F.col("word_rule"))


def engagement_leaders(staged: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most upvoted posts per market and day."""
    posts = (_with_market_and_time(staged).filter(F.col("upvotes").isNotNull())
             .withColumn("post_date", tf.utc_date(F.col("post_timestamp"))))
    ranked = _top_k(posts, ["market_id", "post_date"],
                    [F.col("upvotes").desc(), F.col("post_id").asc()], top)
    return ranked.select("market_id", "post_date", "rank", "post_id", "subreddit", "upvotes",
                         "sentiment_score")


def upvote_growth(raw: DataFrame) -> DataFrame:
    """For posts delivered more than once, upvotes of the kept copy against
    those of the last delivery.

    One ``groupBy`` on the post id: the kept copy is the ``min`` of staging's
    preference struct and the last delivery the ``max`` of (ingested_at,
    upvotes), so every column combines map-side and a post delivered
    millions of times is reduced per task before the shuffle.
    """
    last = F.max(F.when(F.col("ingested_at").isNotNull(),
                        F.struct(F.col("ingested_at").alias("t"), F.col("upvotes").alias("u"))))
    grown = (staging.valid_posts(raw).groupBy("post_id")
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.min(staging.first_ingested_key()).alias("_first"),
                  last.alias("_last"),
                  F.min("ingested_at").alias("first_ingested_at"),
                  F.max("ingested_at").alias("last_ingested_at"),
                  F.count_distinct("market_id").alias("markets"))
             .filter(F.col("copies") >= 2))
    return grown.select(
        "post_id", "copies", F.col("_first.upvotes").alias("first_upvotes"),
        F.col("_last.u").alias("last_upvotes"),
        (F.col("_last.u") - F.col("_first.upvotes")).alias("upvote_growth"),
        "first_ingested_at", "last_ingested_at", "markets")


def top_terms_daily(staged: DataFrame, top: int = 10, min_length: int = 4) -> DataFrame:
    """The ``top`` terms found in the most posts per market and day."""
    terms = (_with_market_and_time(staged)
             .select("market_id", tf.utc_date(F.col("post_timestamp")).alias("post_date"),
                     F.explode(F.array_distinct(F.filter(
                         txt.tokens(F.col("text")), lambda t: F.length(t) >= min_length)))
                     .alias("term")))
    counts = terms.groupBy("market_id", "post_date", "term").agg(
        F.count(F.lit(1)).alias("posts"))
    ranked = _top_k(counts, ["market_id", "post_date"],
                    [F.col("posts").desc(), F.col("term").asc()], top)
    return ranked.select("market_id", "post_date", "rank", "term", "posts")


def ingest_latency_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ingest latency per subreddit and day.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches, so a hot subreddit never gathers its values in one task.
    """
    rows = staged.filter(F.col("subreddit").isNotNull() & F.col("post_timestamp").isNotNull()
                         & F.col("pipeline_latency_seconds").isNotNull())
    q = F.percentile_approx("pipeline_latency_seconds", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("subreddit", tf.utc_date(F.col("post_timestamp")).alias("post_date"))
            .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("subreddit", "post_date", "posts", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def sentiment_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of post sentiment per market and day."""
    q = F.percentile_approx("sentiment_score", [0.25, 0.5, 0.75], accuracy)
    return (_with_market_and_time(staged)
            .groupBy("market_id", tf.utc_date(F.col("post_timestamp")).alias("post_date"))
            .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("market_id", "post_date", "posts", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75")))


def approx_distinct_posts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct post ids per market and ingest day (HyperLogLog++
    sketches merged across tasks) beside the exact raw row count."""
    return (raw.groupBy("market_id", tf.epoch_date(F.col("ingested_at")).alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.approx_count_distinct("post_id", rsd).alias("approx_distinct_posts")))


# Jobs over the landed tables.

def keyword_daily_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return keyword_daily_counts(staged_posts_of(spark, root), tables.watchlist(spark, root))


def watchlist_keyword_pruning_report(spark: SparkSession, root: str) -> DataFrame:
    return watchlist_keyword_pruning(staged_posts_of(spark, root), tables.watchlist(spark, root))


def score_histogram_report(spark: SparkSession, root: str) -> DataFrame:
    return score_histogram(staged_posts_of(spark, root))


def rolling_24h_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    return rolling_24h_sentiment(staged_posts_of(spark, root))


def trailing_anomaly_flags_report(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.trailing_anomaly_flags(aggregates.market_hours(staged_posts_of(spark, root)))


def robust_anomaly_flags_report(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.robust_anomaly_flags(hourly_sentiment_of(spark, root))


def volume_anomaly_flags_report(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.volume_anomaly_flags(aggregates.market_hours(staged_posts_of(spark, root)))


def hourly_sentiment_change_report(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sentiment_change(staged_posts_of(spark, root))


def subreddit_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    return subreddit_divergence(hourly_sentiment_of(spark, root))


def subreddit_share_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return subreddit_share_daily(staged_posts_of(spark, root))


def hour_of_day_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return hour_of_day_profile(staged_posts_of(spark, root))


def crosspost_texts_report(spark: SparkSession, root: str) -> DataFrame:
    return crosspost_texts(staged_posts_of(spark, root))


def all_markets_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    return all_markets_sentiment(staged_posts_of(spark, root), tables.watchlist(spark, root))


def relevance_rule_diff_report(spark: SparkSession, root: str) -> DataFrame:
    return relevance_rule_diff(staged_posts_of(spark, root), tables.watchlist(spark, root))


def engagement_leaders_report(spark: SparkSession, root: str) -> DataFrame:
    return engagement_leaders(staged_posts_of(spark, root))


def upvote_growth_report(spark: SparkSession, root: str) -> DataFrame:
    return upvote_growth(tables.raw_posts(spark, root))


def top_terms_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return top_terms_daily(staged_posts_of(spark, root))


def ingest_latency_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest_latency_quantiles(staged_posts_of(spark, root))


def sentiment_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_quantiles(staged_posts_of(spark, root))


def approx_distinct_posts_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_posts(tables.raw_posts(spark, root))
