"""Declared schemas of every table the engine reads or writes.

Schemas are always declared, never inferred: the raw tables are append-only
landing zones written by several collectors, and inference over dirty JSON or
Parquet files would drift between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WATCHLIST = _struct(("priority", I), ("market_id", S), ("subreddits", T.ArrayType(S)),
                    ("keywords", T.ArrayType(S)))
TRACKED_CONTRACTS = _struct(("ticker", S), ("event_ticker", S), ("title", S))
LEXICON = _struct(("word", S), ("polarity", D), ("kind", S))

POST_MESSAGE = _struct(("post_id", S), ("market_id", S), ("subreddit", S), ("text", S),
                       ("upvotes", L), ("timestamp", D), ("ingested_at", D))
RAW_POSTS = _struct(*[(f.name, f.dataType) for f in POST_MESSAGE.fields],
                    ("sentiment", S), ("sentiment_score", D))
PRICE_ROW = _struct(("market_id", S), ("market_title", S), ("yes_bid", D), ("yes_ask", D),
                    ("volume", D), ("timestamp", D))
RAW_PRICES = PRICE_ROW

SEARCH_RESPONSES = _struct(("response_id", L), ("subreddit", S), ("keyword", S), ("status", I),
                           ("body", S), ("fetched_at", D))
QUOTE_RESPONSES = _struct(("response_id", L), ("ticker", S), ("status", I), ("body", S),
                          ("fetched_at", D))
BROKER_RECORDS = _struct(("topic", S), ("topic_partition", I), ("topic_offset", L),
                         ("broker_ts", T.TimestampType()), ("record_key", T.BinaryType()),
                         ("value", T.BinaryType()))

# Quote fields are declared as strings: a quoted decimal read as DOUBLE would be NULL.
QUOTE_MARKET = _struct(("title", S), ("yes_bid_dollars", S), ("yes_ask_dollars", S),
                       ("volume_fp", S))

STAGED_POSTS = _struct(("post_id", S), ("market_id", S), ("subreddit", S), ("text", S),
                       ("upvotes", L), ("sentiment", S), ("sentiment_score", D),
                       ("post_timestamp", NTZ), ("ingested_at", NTZ),
                       ("pipeline_latency_seconds", L))
HOURLY_SENTIMENT = _struct(("market_id", S), ("subreddit", S), ("window_hour", NTZ),
                           ("post_count", L), ("avg_sentiment_score", D), ("positive_count", L),
                           ("negative_count", L), ("neutral_count", L), ("total_upvotes", L),
                           ("weighted_sentiment", D))
DAILY_SUMMARY = _struct(("market_id", S), ("summary_date", NTZ), ("total_posts", L),
                        ("daily_avg_sentiment", D), ("total_positive", L), ("total_negative", L),
                        ("total_neutral", L), ("total_upvotes", L), ("sentiment_volatility", D))
ANOMALY_FLAGS = _struct(("market_id", S), ("window_hour", NTZ), ("avg_sentiment_score", D),
                        ("post_count", L), ("mean_sentiment", D), ("stddev_sentiment", D),
                        ("z_score", D))
SENTIMENT_VS_PRICE = _struct(("window_hour", NTZ), ("avg_sentiment_score", D), ("post_count", L),
                             ("weighted_sentiment", D), ("implied_expected_cuts", D),
                             ("prob_1_cut", D), ("prob_2_cuts", D), ("prob_3_cuts", D))

TABLES = {
    "watchlist": WATCHLIST,
    "tracked_contracts": TRACKED_CONTRACTS,
    "lexicon": LEXICON,
    "raw_posts": RAW_POSTS,
    "raw_prices": RAW_PRICES,
    "search_responses": SEARCH_RESPONSES,
    "quote_responses": QUOTE_RESPONSES,
    "broker_records": BROKER_RECORDS,
}

MART_SCHEMAS = {
    "daily_summary": DAILY_SUMMARY,
    "anomaly_flags": ANOMALY_FLAGS,
    "sentiment_vs_price": SENTIMENT_VS_PRICE,
}
