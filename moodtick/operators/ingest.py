"""Turning landed search results into post messages and quotes into prices.

The collector's nested loops (market x subreddit x keyword, then each listed
post) become a join of listed posts with the watchlist's routes, a
relevance filter, and a per-id "first candidate wins" selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions import text as txt
from moodtick.operators.joins import broadcast_if_small
from moodtick.sources.responses import parse_market_quotes

MESSAGE_COLUMNS = ["post_id", "market_id", "subreddit", "text", "upvotes", "timestamp",
                   "ingested_at"]
PRICE_COLUMNS = ["market_id", "market_title", "yes_bid", "yes_ask", "volume", "timestamp"]


def watchlist_routes(watchlist: DataFrame) -> DataFrame:
    """Every (subreddit, keyword) search a market watches, with the market's
    priority and full keyword list; duplicates in either array count once."""
    routes = (watchlist
              .select("market_id", "priority", "keywords",
                      F.explode(F.array_distinct("subreddits")).alias("subreddit"))
              .select("market_id", "priority", "keywords", "subreddit",
                      F.explode(F.array_distinct("keywords")).alias("keyword")))
    return broadcast_if_small(routes)


def route_to_markets(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Attach each market whose watchlist entry covers the listing's search.

    The route table is configuration-sized and broadcast after a size check,
    so listings are never shuffled for this join.
    """
    return listings.join(watchlist_routes(watchlist), ["subreddit", "keyword"])


def with_post_text(listings: DataFrame) -> DataFrame:
    return listings.withColumn("text", txt.post_text(F.col("title"), F.col("selftext")))


def filter_relevant(posts: DataFrame, boundary: str = "space") -> DataFrame:
    """Keep posts that mention any phrase of their market's keyword list."""
    return posts.filter(txt.mentions_any(F.col("text"), F.col("keywords"), boundary))


def relevant_candidates(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Routed, relevant listed posts with a non-null id."""
    routed = route_to_markets(listings.filter(F.col("post_id").isNotNull()), watchlist)
    return filter_relevant(with_post_text(routed))


def merge_search_results(candidates: DataFrame) -> DataFrame:
    """One candidate per post id: the first by fetch time, response, market
    priority and array position.  ``row_number() == 1`` is planned with a
    partial top-1 before the shuffle."""
    w = Window.partitionBy("post_id").orderBy("fetched_at", "response_id", "priority", "position")
    return (candidates.withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") == 1).drop("_pick"))


def unseen_posts(posts: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Drop posts whose id was already published."""
    return posts.join(seen_ids.select("post_id").distinct(), "post_id", "left_anti")


def to_post_messages(winners: DataFrame) -> DataFrame:
    """Winning candidates to the seven message columns."""
    return winners.select(
        "post_id", "market_id", "subreddit", "text",
        F.coalesce(F.col("score"), F.lit(0).cast("long")).alias("upvotes"),
        F.col("created_utc").alias("timestamp"), F.col("fetched_at").alias("ingested_at"))


def collect_posts(listings: DataFrame, watchlist: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """New, relevant post messages from listed posts: route, filter, keep
    the first candidate per id, drop already-published ids."""
    winners = merge_search_results(relevant_candidates(listings, watchlist))
    return to_post_messages(unseen_posts(winners, seen_ids))


def newest_per_search(listings: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` newest distinct posts per (subreddit, keyword) search."""
    per_post = (listings.filter(F.col("post_id").isNotNull() & F.col("created_utc").isNotNull())
                .groupBy("subreddit", "keyword", "post_id")
                .agg(F.max("created_utc").alias("created_utc")))
    w = Window.partitionBy("subreddit", "keyword").orderBy(F.col("created_utc").desc(),
                                                           F.col("post_id").asc())
    return (per_post.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("subreddit", "keyword", "rank", "post_id", "created_utc"))


def tracked_only(responses: DataFrame, tracked: DataFrame, key: str = "ticker") -> DataFrame:
    """Keep rows whose ticker is a tracked contract (exact match)."""
    tickers = broadcast_if_small(tracked.select(F.col("ticker").alias(key)).distinct())
    return responses.join(tickers, key, "left_semi")


def with_tracked_flag(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add ``tracked``: whether the requested ticker is a tracked contract."""
    tickers = broadcast_if_small(tracked.select("ticker").distinct()
                                 .withColumn("tracked", F.lit(True)))
    return (responses.join(tickers, "ticker", "left")
            .withColumn("tracked", F.coalesce(F.col("tracked"), F.lit(False))))


def to_price_rows(quotes: DataFrame) -> DataFrame:
    """Parsed quotes to the six price columns; the requested ticker is the
    market id and the fetch time the timestamp."""
    return quotes.select(F.col("ticker").alias("market_id"), "market_title", "yes_bid", "yes_ask",
                         "volume", F.col("fetched_at").alias("timestamp"))


def price_snapshot_rows(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Usable quote responses for tracked contracts, as price rows."""
    ok = tracked_only(responses.filter(F.col("status") == 200), tracked)
    quotes = parse_market_quotes(ok).filter(F.col("quote_ok"))
    return to_price_rows(quotes)
