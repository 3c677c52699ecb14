"""Reports that put sentiment beside contract prices.

The per-event implied value has one row per event and hour, so every join
against it has a small, bounded side (AQE broadcasts it at run time) and
every window over it holds one event's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.functions import text as txt
from moodtick.functions import time as tf
from moodtick.operators import aggregates, anomalies, prices
from moodtick.operators.joins import broadcast_if_small
from moodtick.plans.marts import FLAGSHIP_EVENT, daily_summary_report, hourly_sentiment_of
from moodtick.plans.marts import staged_posts_of
from moodtick.plans.post_analytics import market_keywords
from moodtick.sources import tables


def sentiment_vs_price_by_event(hourly: DataFrame, implied: DataFrame) -> DataFrame:
    """Each hourly row beside the implied value of its own event in that hour."""
    price = implied.select(F.col("event_ticker").alias("market_id"),
                           F.col("price_hour").alias("window_hour"),
                           "contracts_quoted", "implied_value", "implied_normalized")
    return (hourly.join(price, ["market_id", "window_hour"], "left")
            .select("market_id", "subreddit", "window_hour", "avg_sentiment_score",
                    "post_count", "weighted_sentiment", "contracts_quoted", "implied_value",
                    "implied_normalized"))


def sentiment_vs_latest_price(hourly: DataFrame, implied: DataFrame) -> DataFrame:
    """As-of join: each hourly row beside the latest implied value of its
    event at or before its hour, carried forward over unpriced hours.

    Spark has no as-of join, so both sides are unioned per event and the last
    price seen is carried forward with ``last(..., ignorenulls)`` over a
    window ordered by hour; a price at the same hour sorts first.  A window
    partition holds one event's hourly rows and price hours.
    """
    sentiment = hourly.filter(F.col("market_id").isNotNull()
                              & F.col("window_hour").isNotNull()).select(
        F.col("market_id").alias("_key"), F.col("window_hour").alias("_t"), F.lit(1).alias("_kind"),
        "market_id", "subreddit", "window_hour", "post_count", "avg_sentiment_score",
        F.lit(None).cast("struct<price_hour:timestamp_ntz,implied_value:double,"
                         "implied_normalized:double>").alias("_price"))
    quotes = implied.select(
        F.col("event_ticker").alias("_key"), F.col("price_hour").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("market_id"), F.lit(None).cast("string").alias("subreddit"),
        F.lit(None).cast("timestamp_ntz").alias("window_hour"),
        F.lit(None).cast("long").alias("post_count"),
        F.lit(None).cast("double").alias("avg_sentiment_score"),
        F.struct("price_hour", "implied_value", "implied_normalized").alias("_price"))
    w = (Window.partitionBy("_key").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (sentiment.unionByName(quotes)
               .withColumn("_last", F.last("_price", ignorenulls=True).over(w))
               .filter(F.col("_kind") == 1))
    return carried.select(
        "market_id", "subreddit", "window_hour", "post_count", "avg_sentiment_score",
        F.col("_last.price_hour").alias("price_hour"),
        F.col("_last.implied_value").alias("implied_value"),
        F.col("_last.implied_normalized").alias("implied_normalized"),
        tf.hours_between(F.col("_last.price_hour"), F.col("window_hour")).alias("price_age_hours"))


def keyword_sentiment_vs_price(staged: DataFrame, watchlist: DataFrame,
                               implied: DataFrame) -> DataFrame:
    """Per market, watched keyword and hour: the posts that mention the
    keyword and their mean score, beside the implied value of the market's
    event in that hour (NULL when it was not priced), to see which phrases
    move with the price.

    Posts explode to their matching keywords only; the counts are partially
    aggregated per (market, keyword, hour) before the join with the implied
    values, which hold one row per event and hour.
    """
    posts = aggregates.with_window_hour(
        staged.filter(F.col("market_id").isNotNull() & F.col("post_timestamp").isNotNull()))
    hits = (posts.join(market_keywords(watchlist), "market_id")
            .select("market_id", "window_hour", "sentiment_score",
                    F.explode(txt.matching_phrases(F.col("text"), F.col("keywords")))
                    .alias("keyword")))
    hourly = (hits.groupBy("market_id", "keyword", "window_hour")
              .agg(F.count(F.lit(1)).alias("post_count"),
                   F.avg("sentiment_score").alias("avg_sentiment_score")))
    price = implied.select(F.col("event_ticker").alias("market_id"),
                           F.col("price_hour").alias("window_hour"),
                           "implied_value", "implied_normalized")
    return hourly.join(price, ["market_id", "window_hour"], "left").select(
        "market_id", "keyword", "window_hour", "post_count", "avg_sentiment_score",
        "implied_value", "implied_normalized")


def _event_sentiment(staged: DataFrame, event: str) -> DataFrame:
    return (aggregates.market_hours(staged.filter(F.col("market_id") == event))
            .select(F.col("hour_seconds").alias("h"), F.col("avg_sentiment_score").alias("s"),
                    F.col("post_count").alias("n")))


def _event_prices(implied: DataFrame, event: str) -> DataFrame:
    return implied.filter(F.col("event_ticker") == event).select(
        tf.timestamp_to_seconds(F.col("price_hour")).alias("h"),
        F.col("implied_value").alias("p"))


def _price_moves(event_prices: DataFrame) -> DataFrame:
    """d(h) = p(h) - p(h - 1 h), where both hours are priced."""
    previous = event_prices.select((F.col("h") + 3600).alias("h"), F.col("p").alias("p_prev"))
    return event_prices.join(previous, "h").select("h", (F.col("p") - F.col("p_prev")).alias("d"))


def sentiment_price_lead_lag(staged: DataFrame, implied: DataFrame, event: str = FLAGSHIP_EVENT,
                             max_lag: int = 24) -> DataFrame:
    """Pearson correlation of hourly sentiment s(h) with the implied-value
    move d(h + L), for every lag L in [-max_lag, max_lag] hours.

    Each sentiment hour is paired with its candidate lags by an array
    explode and an equi-join on the target hour, so the work is linear in
    the number of hours times lags.
    """
    spark = staged.sparkSession
    s = _event_sentiment(staged, event)
    d = _price_moves(_event_prices(implied, event)).withColumnRenamed("h", "target")
    pairs = (s.select("s", "h", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
                      .alias("lag_hours"))
             .withColumn("target", F.col("h") + F.col("lag_hours") * 3600)
             .join(d, "target"))
    stats = _pair_correlation(pairs, ["lag_hours"])
    lags = spark.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag_hours"))
    return (lags.join(stats, "lag_hours", "left")
            .select("lag_hours", F.coalesce(F.col("n_pairs"), F.lit(0)).alias("n_pairs"),
                    "correlation"))


def _pair_correlation(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the pair count and the Pearson correlation of ``s`` with
    ``d``; NULL below three pairs or when either side has no variance."""
    stats = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.covar_samp("s", "d").alias("_cov"),
        F.var_samp("s").alias("_vs"), F.var_samp("d").alias("_vd"))
    usable = (F.col("n_pairs") >= 3) & (F.col("_vs") > 0) & (F.col("_vd") > 0)
    return stats.select(*keys, "n_pairs", F.when(usable, F.try_divide(
        F.col("_cov"), F.sqrt(F.col("_vs") * F.col("_vd")))).alias("correlation"))


def subreddit_lead_lag(hourly: DataFrame, implied: DataFrame, max_lag: int = 24) -> DataFrame:
    """Per event, subreddit and lag L in [-max_lag, max_lag] hours, the
    Pearson correlation of the subreddit's hourly sentiment s(h) with its
    event's implied-value move d(h + L): forums whose correlation peaks at a
    positive lag move before the price.

    The price moves (one row per event and hour) are the side that is
    exploded over the lags; each copy is keyed by the sentiment hour it pairs
    with, so pairing is one equi-join on (event, hour) and the statistics
    are one partial aggregation per (event, subreddit, lag).  Only lags with
    at least one pair are reported; a correlation needs three pairs and
    non-zero variance on both sides.
    """
    # A window over one event's priced hours finds the previous hour, so the
    # implied values are computed once rather than once per side of a self-join.
    by_hour = Window.partitionBy("event_ticker").orderBy("h")
    moves = (implied.filter(F.col("event_ticker").isNotNull())
             .select("event_ticker", tf.timestamp_to_seconds(F.col("price_hour")).alias("h"),
                     F.col("implied_value").alias("p"))
             .withColumn("_h_prev", F.lag("h").over(by_hour))
             .withColumn("p_prev", F.lag("p").over(by_hour))
             .filter(F.col("_h_prev") == F.col("h") - 3600))
    shifted = (moves
               .select(F.col("event_ticker").alias("market_id"),
                       F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag_hours"),
                       F.col("h").alias("_target"), (F.col("p") - F.col("p_prev")).alias("d"))
               .withColumn("h", F.col("_target") - F.col("lag_hours") * 3600))
    sentiment = (hourly.filter(F.col("market_id").isNotNull() & F.col("window_hour").isNotNull()
                               & F.col("avg_sentiment_score").isNotNull())
                 .select("market_id", "subreddit",
                         tf.timestamp_to_seconds(F.col("window_hour")).alias("h"),
                         F.col("avg_sentiment_score").alias("s")))
    return _pair_correlation(sentiment.join(shifted, ["market_id", "h"]),
                             ["market_id", "subreddit", "lag_hours"])


# Changes at most this large count as no move (summation noise, not a trend).
MOVE_EPSILON = 1e-9


def sentiment_price_divergence(market_hours: DataFrame, implied: DataFrame) -> DataFrame:
    """Per event and hour, the hour-over-hour change of the event's mean post
    sentiment beside the change of its implied value; ``diverging`` marks
    hours where the two move in opposite directions, the hours where the
    crowd's mood and the market's price disagree.  A change counts as a move
    only beyond ``MOVE_EPSILON``: both sides are differences of sums, whose
    last bits depend on summation order, so an unchanged value must not
    read as a tiny move.

    Only hours with posts and prices in both the hour and the hour before
    are reported.  The previous hour is found by an equi-join on (event,
    hour) rather than a window over each event, so a heavily discussed
    event spreads over many tasks; both sides hold one row per event and
    hour, never posts.
    """
    def moves(df: DataFrame, key: str, hour: str, value: str, name: str,
              extra: list[str]) -> DataFrame:
        now = df.filter(F.col(key).isNotNull() & F.col(hour).isNotNull()).select(
            F.col(key).alias("market_id"), F.col(hour).alias("window_hour"),
            F.col(value).alias("_now"), *extra)
        before = now.select("market_id",
                            (F.col("window_hour") + F.expr("INTERVAL 1 HOUR")).alias("window_hour"),
                            F.col("_now").alias("_before"))
        return now.join(before, ["market_id", "window_hour"]).select(
            "market_id", "window_hour", *extra, (F.col("_now") - F.col("_before")).alias(name))

    sentiment = moves(market_hours, "market_id", "window_hour", "avg_sentiment_score",
                      "sentiment_change", ["post_count"])
    price = moves(implied, "event_ticker", "price_hour", "implied_value",
                  "implied_value_change", [])
    def direction(c: str) -> F.Column:
        return F.when(F.abs(F.col(c)) > MOVE_EPSILON, F.signum(c)).otherwise(F.lit(0.0))
    opposite = direction("sentiment_change") * direction("implied_value_change") < 0
    return (sentiment.join(price, ["market_id", "window_hour"])
            .select("market_id", "window_hour", "post_count", "sentiment_change",
                    "implied_value_change", F.coalesce(opposite, F.lit(False)).alias("diverging")))


def sentiment_price_regression(staged: DataFrame, implied: DataFrame,
                               event: str = FLAGSHIP_EVENT) -> DataFrame:
    """Least-squares fit of next hour's implied-value move on this hour's
    sentiment and log post volume.

    The fit needs only first and second moments, which one distributed
    aggregation computes (``covar_samp`` and ``var_samp`` are numerically
    stable); the 2x2 normal equations of the centred problem are then solved
    in column expressions, so no sample leaves the executors.
    """
    s = _event_sentiment(staged, event)
    p = _event_prices(implied, event)
    following = p.select((F.col("h") - 3600).alias("h"), F.col("p").alias("p_next"))
    samples = (s.join(p, "h").join(following, "h")
               .select(F.col("s").alias("x1"), F.log1p(F.col("n")).alias("x2"),
                       (F.col("p_next") - F.col("p")).alias("y")))
    m = samples.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.avg("y").alias("my"), F.var_samp("x1").alias("v11"), F.var_samp("x2").alias("v22"),
        F.covar_samp("x1", "x2").alias("c12"), F.covar_samp("x1", "y").alias("c1y"),
        F.covar_samp("x2", "y").alias("c2y"), F.var_samp("y").alias("vyy"))
    det = F.col("v11") * F.col("v22") - F.col("c12") * F.col("c12")
    solvable = ((F.col("n") >= 3) & (F.col("v11") > 0) & (F.col("v22") > 0)
                & (F.abs(det) > F.lit(1e-12) * F.col("v11") * F.col("v22")))
    b1 = (F.col("c1y") * F.col("v22") - F.col("c2y") * F.col("c12")) / det
    b2 = (F.col("c2y") * F.col("v11") - F.col("c1y") * F.col("c12")) / det
    fitted = m.select(
        "n", "my", "m1", "m2", "vyy", "c1y", "c2y",
        F.when(solvable, b1).alias("b1"), F.when(solvable, b2).alias("b2"))
    explained = F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y")
    return fitted.select(
        F.lit(event).alias("event_ticker"), F.col("n").alias("n_samples"),
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("coef_sentiment"), F.col("b2").alias("coef_log_posts"),
        F.when(F.col("b1").isNotNull(), F.try_divide(explained, F.col("vyy"))).alias("r2"))


def daily_sentiment_price(daily: DataFrame, implied: DataFrame) -> DataFrame:
    """Daily posts and sentiment beside the opening and closing implied value
    of the market's own event that day."""
    by_day = (implied.groupBy("event_ticker", tf.utc_date(F.col("price_hour")).alias("_date"))
              .agg(F.count(F.lit(1)).alias("priced_hours"),
                   F.min(F.struct("price_hour", "implied_value")).alias("_open"),
                   F.max(F.struct("price_hour", "implied_value")).alias("_close"))
              .withColumnRenamed("event_ticker", "market_id"))
    days = (daily.filter(F.col("market_id").isNotNull() & F.col("summary_date").isNotNull())
            .withColumn("_date", tf.utc_date(F.col("summary_date"))))
    return (days.join(by_day, ["market_id", "_date"], "left")
            .select("market_id", "summary_date", "total_posts", "daily_avg_sentiment",
                    F.coalesce(F.col("priced_hours"), F.lit(0)).alias("priced_hours"),
                    F.col("_open.implied_value").alias("open_implied_value"),
                    F.col("_close.implied_value").alias("close_implied_value")))


def market_coverage(watchlist: DataFrame, tracked: DataFrame, staged: DataFrame,
                    raw_prices: DataFrame) -> DataFrame:
    """Per watched market: how much post and price data the system holds."""
    markets = watchlist.select(
        "market_id", "priority", F.size("subreddits").alias("watched_subreddits"),
        F.size("keywords").alias("keyword_count"))
    posts = staged.filter(F.col("market_id").isNotNull()).groupBy("market_id").agg(
        F.count(F.lit(1)).alias("staged_count"),
        F.count_distinct(tf.utc_date(F.col("post_timestamp"))).alias("post_days"),
        F.count_distinct("subreddit").alias("subreddits_seen"))
    ladder = broadcast_if_small(tracked.select("ticker", "event_ticker"))
    contracts = ladder.groupBy(F.col("event_ticker").alias("market_id")).agg(
        F.count(F.lit(1)).alias("contract_count"))
    quotes = (raw_prices.join(ladder, raw_prices["market_id"] == ladder["ticker"])
              .groupBy(F.col("event_ticker").alias("market_id"))
              .agg(F.count(F.lit(1)).alias("price_rows"),
                   F.min("timestamp").alias("first_price"),
                   F.max("timestamp").alias("last_price")))
    zero = F.lit(0).cast("long")
    return (markets.join(posts, "market_id", "left").join(contracts, "market_id", "left")
            .join(quotes, "market_id", "left")
            .select("market_id", "priority", "watched_subreddits", "keyword_count",
                    F.coalesce("staged_count", zero).alias("staged_count"),
                    F.coalesce("post_days", zero).alias("post_days"),
                    F.coalesce("subreddits_seen", zero).alias("subreddits_seen"),
                    F.coalesce("contract_count", zero).alias("contract_count"),
                    F.coalesce("price_rows", zero).alias("price_rows"),
                    "first_price", "last_price"))


# Jobs over the landed tables.

def implied_value_by_event_of(spark: SparkSession, root: str) -> DataFrame:
    return prices.implied_value_by_event(tables.raw_prices(spark, root))


def implied_value_by_event_report(spark: SparkSession, root: str) -> DataFrame:
    return implied_value_by_event_of(spark, root)


def sentiment_vs_price_by_event_report(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_vs_price_by_event(hourly_sentiment_of(spark, root),
                                       implied_value_by_event_of(spark, root))


def sentiment_vs_latest_price_report(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_vs_latest_price(hourly_sentiment_of(spark, root),
                                     implied_value_by_event_of(spark, root))


def sentiment_price_lead_lag_report(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_price_lead_lag(staged_posts_of(spark, root),
                                    implied_value_by_event_of(spark, root))


def subreddit_lead_lag_report(spark: SparkSession, root: str) -> DataFrame:
    return subreddit_lead_lag(hourly_sentiment_of(spark, root),
                              implied_value_by_event_of(spark, root))


def keyword_sentiment_vs_price_report(spark: SparkSession, root: str) -> DataFrame:
    return keyword_sentiment_vs_price(staged_posts_of(spark, root),
                                      tables.watchlist(spark, root),
                                      implied_value_by_event_of(spark, root))


def sentiment_price_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_price_divergence(aggregates.market_hours(staged_posts_of(spark, root)),
                                      implied_value_by_event_of(spark, root))


def sentiment_price_regression_report(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_price_regression(staged_posts_of(spark, root),
                                      implied_value_by_event_of(spark, root))


def contract_hourly_bars_report(spark: SparkSession, root: str) -> DataFrame:
    return prices.contract_hourly_bars(tables.raw_prices(spark, root))


def contract_spread_anomalies_report(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.spread_anomaly_flags(contract_hourly_bars_report(spark, root))


def price_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_gaps(tables.raw_prices(spark, root),
                             broadcast_if_small(tables.tracked_contracts(spark, root)))


def daily_sentiment_price_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_sentiment_price(daily_summary_report(spark, root),
                                 implied_value_by_event_of(spark, root))


def market_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return market_coverage(tables.watchlist(spark, root), tables.tracked_contracts(spark, root),
                           staged_posts_of(spark, root), tables.raw_prices(spark, root))
