"""Ingestion jobs: landed search responses to post messages, landed quotes
to price rows, and the health reports that explain what was dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick import schemas
from moodtick.functions import time as tf
from moodtick.functions.values import decode_message
from moodtick.operators import ingest
from moodtick.session import job_folder
from moodtick.sources import broker, sinks, tables
from moodtick.sources.responses import is_listing, listing_children, parse_market_quotes
from moodtick.sources.responses import parse_post_listings


def published_post_ids(records: DataFrame) -> DataFrame:
    """Ids carried by decodable forum-post records."""
    decoded = broker.decode_posts(records.filter(F.col("topic") == broker.POST_TOPIC))
    return decoded.filter(F.col("decodable") & F.col("post_id").isNotNull()).select("post_id")


def index_published_ids(spark: SparkSession, topic: list[broker.TopicSource], folder: str) -> DataFrame:
    """The post ids on a topic, from an index below ``folder`` that reads each record once.

    Every call adds what has arrived since the last one, so the topic's history is not
    decoded again.  ``topic`` lists the places that hold its records, always in the same order."""
    found = []
    for number, source in enumerate(topic):
        ids = published_post_ids(broker.read_topic_stream(spark, source, [broker.POST_TOPIC]))
        (ids.writeStream.queryName(f"index_ids_{number}").format("parquet").option("path", f"{folder}/ids-{number}")
         .option("checkpointLocation", f"{folder}/progress-{number}").trigger(availableNow=True)
         .start().awaitTermination())
        found.append(sinks.read_table_or_empty(spark, f"{folder}/ids-{number}", ids.schema))
    return reduce(DataFrame.unionByName, found)


def collect_and_publish(spark: SparkSession, responses: DataFrame, watchlist: DataFrame,
                        source: broker.TopicSource, sink: sinks.TopicSink, index: str | None = None) -> int:
    """Turn landed search responses into new post messages and publish them.

    Ids already on the topic (in the broker's records or in earlier runs'
    output at ``sink``) count as seen, so rerunning publishes nothing twice.
    ``index`` is a folder that keeps the seen ids from run to run; without it the
    topic is decoded whole.  Returns the number of messages published.
    """
    topic = [source]
    if sink.path and sinks.path_exists(spark, sink.path):
        topic.append(broker.TopicSource(path=sink.path))
    if index:
        seen = index_published_ids(spark, topic, index)
    else:
        seen = reduce(DataFrame.unionByName, [
            published_post_ids(broker.read_topics(spark, place, [broker.POST_TOPIC])) for place in topic])
    messages = ingest.collect_posts(parse_post_listings(responses), watchlist, seen)
    return sinks.publish(messages, broker.POST_TOPIC, sink)


def collect_posts_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish new, relevant post messages to a fresh landing folder and
    return them as they were published."""
    sink = sinks.TopicSink(path=job_folder(spark, "forum-posts-topic"))
    collect_and_publish(spark, tables.search_responses(spark, root),
                        tables.watchlist(spark, root), broker.landed_source(root), sink)
    published = sinks.read_published(spark, sink, broker.POST_TOPIC)
    return published.select(decode_message(F.col("value"), schemas.POST_MESSAGE).alias("m")) \
        .select("m.*")


def parse_post_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed post of every usable search response."""
    return parse_post_listings(tables.search_responses(spark, root))


def newest_per_search_report(spark: SparkSession, root: str) -> DataFrame:
    """The fifty newest distinct posts of each search."""
    return ingest.newest_per_search(parse_post_listings(tables.search_responses(spark, root)))


def listing_discovery_delay(listings: DataFrame) -> DataFrame:
    """Per forum and discovery day: how long posts took to appear in search
    results.  A post's forum is that of its earliest fetch (ties: smallest)."""
    first_seen = (listings.filter(F.col("post_id").isNotNull() & F.col("created_utc").isNotNull())
                  .groupBy("post_id")
                  .agg(F.min(F.struct("fetched_at", "subreddit")).alias("_first"),
                       F.max("created_utc").alias("created_utc")))
    delays = first_seen.select(
        F.col("_first.subreddit").alias("subreddit"),
        tf.epoch_date(F.col("_first.fetched_at")).alias("discovery_date"),
        (F.col("_first.fetched_at") - F.col("created_utc")).alias("delay"))
    return (delays.groupBy("subreddit", "discovery_date")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("delay").alias("avg_delay_seconds"),
                 F.max("delay").alias("max_delay_seconds")))


def listing_discovery_delay_report(spark: SparkSession, root: str) -> DataFrame:
    return listing_discovery_delay(parse_post_listings(tables.search_responses(spark, root)))


def response_health(responses: DataFrame) -> DataFrame:
    """Per search and fetch day: succeeded, rate-limited and failed responses
    and the posts they listed."""
    ok = is_listing(F.col("status"), F.col("body"))
    listed = F.size(listing_children(F.col("body")))
    classified = responses.select(
        "subreddit", "keyword", tf.epoch_date(F.col("fetched_at")).alias("fetch_date"),
        ok.alias("ok"), F.col("status"), F.when(ok, listed).alias("listed"))
    return (classified.groupBy("subreddit", "keyword", "fetch_date")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("ok")).alias("ok_responses"),
                 F.count_if(~F.col("ok") & (F.col("status") == 429)).alias("rate_limited"),
                 F.count_if(~F.col("ok") & F.col("status").isNull()).alias("no_status"),
                 F.count_if(~F.col("ok") & F.col("status").isNotNull()
                            & (F.col("status") != 429)).alias("other_failures"),
                 F.coalesce(F.sum("listed"), F.lit(0)).cast("long").alias("listed_posts"),
                 F.count_if(F.col("ok") & (F.col("listed") == 0)).alias("empty_listings")))


def response_health_report(spark: SparkSession, root: str) -> DataFrame:
    return response_health(tables.search_responses(spark, root))


def search_yield(responses: DataFrame, watchlist: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Per search: responses, listed and distinct posts, relevant posts and
    the new posts it contributed to the topic."""
    listings = parse_post_listings(responses)
    candidates = ingest.relevant_candidates(listings, watchlist)
    winners = ingest.unseen_posts(ingest.merge_search_results(candidates), seen_ids)
    keys = ["subreddit", "keyword"]
    counts = responses.groupBy(*keys).agg(F.count(F.lit(1)).alias("responses"))
    listed = listings.groupBy(*keys).agg(F.count(F.lit(1)).alias("listed"),
                                         F.count_distinct("post_id").alias("distinct_posts"))
    relevant = candidates.groupBy(*keys).agg(F.count_distinct("post_id").alias("relevant_posts"))
    new = winners.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_posts"))
    zero = F.lit(0).cast("long")
    return (counts.join(listed, keys, "left").join(relevant, keys, "left")
            .join(new, keys, "left")
            .select(*keys, "responses",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("listed", "distinct_posts", "relevant_posts", "new_posts")]))


def search_yield_report(spark: SparkSession, root: str) -> DataFrame:
    seen = published_post_ids(tables.broker_records(spark, root))
    return search_yield(tables.search_responses(spark, root), tables.watchlist(spark, root), seen)


def ingest_price_snapshot(responses: DataFrame, tracked: DataFrame, target: str) -> int:
    """Append one price row per usable quote response for a tracked contract
    to the raw price table at ``target``; returns the rows written."""
    return sinks.append_rows(ingest.price_snapshot_rows(responses, tracked), target)


def ingest_price_snapshots_report(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed quotes to a fresh raw price table and return it."""
    target = job_folder(spark, "raw-prices")
    ingest_price_snapshot(tables.quote_responses(spark, root),
                          tables.tracked_contracts(spark, root), target)
    return spark.read.schema(schemas.RAW_PRICES).parquet(target)


def quote_health(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per requested ticker and fetch day: quotes used and why others were not."""
    flagged = parse_market_quotes(ingest.with_tracked_flag(responses, tracked))
    used = F.col("tracked") & (F.col("status") == 200) & F.col("quote_ok")
    failed = F.col("tracked") & (F.col("status").isNull() | (F.col("status") != 200))
    return (flagged.groupBy("ticker", tf.epoch_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(used).alias("used"),
                 F.count_if(~F.col("tracked")).alias("untracked"),
                 F.count_if(failed).alias("failed_status"),
                 F.count_if(F.col("tracked") & (F.col("status") == 200) & ~F.col("quote_ok"))
                 .alias("bad_body")))


def quote_health_report(spark: SparkSession, root: str) -> DataFrame:
    return quote_health(tables.quote_responses(spark, root), tables.tracked_contracts(spark, root))
