"""The reporting models: staging, hourly sentiment and the three marts.

Each ``*_report`` function takes a session and the folder holding the landed
tables and returns the model as a lazy DataFrame.  ``build_marts`` publishes
all five in one refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.operators import aggregates, anomalies, prices, staging
from moodtick.sources import tables

# The event whose ladder the flagship report prices: the watchlist's first
# market, a count of rate cuts.
FLAGSHIP_EVENT = "RCUT-27DEC31"


def flagship_contracts(event: str = FLAGSHIP_EVENT) -> dict[str, str]:
    """Output column -> ticker for the outcome prices of the flagship report."""
    return {"prob_1_cut": f"{event}-T1", "prob_2_cuts": f"{event}-T2",
            "prob_3_cuts": f"{event}-T3"}


def staged_posts_of(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_posts(tables.raw_posts(spark, root))


def hourly_sentiment_of(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.hourly_sentiment(staged_posts_of(spark, root))


def staged_posts_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid, deduplicated posts with whole-second timestamps and latency."""
    return staged_posts_of(spark, root)


def hourly_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sentiment per market and subreddit."""
    return hourly_sentiment_of(spark, root)


def hourly_sentiment_normalized_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly engagement-weighted sentiment divided by total upvotes."""
    return aggregates.hourly_sentiment_normalized(staged_posts_of(spark, root))


def daily_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals, mean and volatility per market over hourly buckets."""
    return aggregates.daily_rollup(hourly_sentiment_of(spark, root))


def daily_summary_over_posts_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary per market with mean and volatility taken over posts."""
    return aggregates.daily_rollup_over_posts(staged_posts_of(spark, root))


def anomaly_flags_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows more than two deviations from their market's mean."""
    return anomalies.anomaly_flags(hourly_sentiment_of(spark, root))


def staged_prices_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw prices with whole-second and hourly timestamps, ask dropped."""
    return staging.stage_prices(tables.raw_prices(spark, root))


def sentiment_vs_price(hourly: DataFrame, raw_prices: DataFrame,
                       contracts: dict[str, str] | None = None) -> DataFrame:
    """Every hourly sentiment row beside its hour's implied expected outcome
    and outcome prices.

    Prices are grouped by hour alone, every event and repeated poll included,
    and joined many-to-one on the hour; hours with only prices are absent.
    The per-hour price side has one row per hour, so AQE broadcasts it.
    """
    contracts = contracts or flagship_contracts()
    implied = prices.hourly_implied_value(staging.stage_prices(raw_prices), contracts)
    joined = hourly.join(implied, hourly["window_hour"] == implied["price_hour"], "left")
    return anomalies.newest_first(joined.select(
        "window_hour", "avg_sentiment_score", "post_count", "weighted_sentiment",
        "implied_expected_cuts", *contracts.keys()))


def sentiment_vs_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: hourly sentiment beside the market-implied number of cuts."""
    return sentiment_vs_price(hourly_sentiment_of(spark, root), tables.raw_prices(spark, root))


def mart_frames(hourly: DataFrame, raw_prices: DataFrame) -> dict[str, DataFrame]:
    """The three marts computed from one hourly table."""
    return {
        "daily_summary": aggregates.daily_rollup(hourly),
        "anomaly_flags": anomalies.anomaly_flags(hourly),
        "sentiment_vs_price": sentiment_vs_price(hourly, raw_prices),
    }


def market_leaderboard_daily(daily: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most discussed markets of each day."""
    w = Window.partitionBy("summary_date").orderBy(F.col("total_posts").desc(),
                                                   F.col("market_id").asc())
    return (daily.filter(F.col("market_id").isNotNull() & F.col("summary_date").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("summary_date", "rank", "market_id", "total_posts", "daily_avg_sentiment"))


def market_leaderboard_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The five most discussed markets of each day with their mean sentiment."""
    return market_leaderboard_daily(daily_summary_report(spark, root))
