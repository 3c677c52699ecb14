"""The whole system in one run: from landed responses and topics to the reporting models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtick import schemas
from moodtick.operators import ingest
from moodtick.operators.scoring import lexicon_scorer
from moodtick.plans.ingestion import collect_and_publish
from moodtick.plans.maintenance import build_marts
from moodtick.session import job_folder
from moodtick.sources import broker, sinks, tables
from moodtick.streaming import topics


@dataclass(frozen=True)
class LandedInputs:
    """What a run reads: configuration and search responses as tables, and the places
    where topic records and quote responses land."""

    watchlist: DataFrame
    tracked_contracts: DataFrame
    lexicon: DataFrame
    search_responses: DataFrame
    records: broker.TopicSource
    quotes: broker.TopicSource


def start_quote_stream(spark: SparkSession, source: broker.TopicSource, tracked: DataFrame,
                       output: topics.StreamOutput, trigger: dict | None = None) -> StreamingQuery:
    """Append a price row for every usable quote response that landed since the last run."""
    landed = broker.read_landed_stream(spark, source, schemas.QUOTE_RESPONSES)
    rows = ingest.price_snapshot_rows(landed, tracked).withColumn("decodable", F.lit(True))
    return (rows.writeStream.queryName("ingest_quotes")
            .foreachBatch(topics.batch_appender("quotes", output, topics.PRICE_COLUMNS, None))
            .option("checkpointLocation", output.checkpoint).trigger(**(trigger or topics.CATCH_UP)).start())


def landed_to_marts(spark: SparkSession, inputs: LandedInputs, folder: str, database: str) -> DataFrame:
    """Bring raw tables and models up to date with everything that has landed.

    New relevant posts found by searches are published to the post topic, whose records
    are scored into ``<database>.raw_posts``; price records and quote responses become
    ``<database>.raw_prices``.  ``folder`` keeps both tables' files and the progress of
    each input, so a response or record enters once however often the job runs or
    fails.  All five models are then rebuilt from the two tables.  Returns the
    sentiment-versus-price model.
    """
    published = sinks.TopicSink(path=f"{folder}/published-posts")
    collect_and_publish(spark, inputs.search_responses, inputs.watchlist, inputs.records, published,
                        index=f"{folder}/seen-ids")
    scorer = lexicon_scorer(inputs.lexicon)
    out = lambda table, origin: topics.StreamOutput(f"{folder}/{table}/origin={origin}",
                                                    f"{folder}/progress/{table}-{origin}")
    running = [
        topics.start_post_stream(spark, inputs.records, scorer, out("raw_posts", "topic")),
        topics.start_post_stream(spark, broker.TopicSource(path=published.path), scorer, out("raw_posts", "searches"),
                                 name="score_found_posts"),
        topics.start_price_stream(spark, inputs.records, out("raw_prices", "topic")),
        start_quote_stream(spark, inputs.quotes, inputs.tracked_contracts, out("raw_prices", "quotes"))]
    for query in running:
        query.awaitTermination()
    sinks.ensure_database(spark, database, f"{folder}/warehouse")
    raw = [tables.register_batches(spark, f"{database}.{name}", f"{folder}/{name}", schema, ["origin string"])
           for name, schema in (("raw_posts", schemas.RAW_POSTS), ("raw_prices", schemas.RAW_PRICES))]
    build_marts(spark, *raw, f"{folder}/warehouse", database)
    return spark.table(f"{database}.sentiment_vs_price")


def landed_to_marts_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole system over everything below ``root``, into tables of its own."""
    inputs = LandedInputs(tables.watchlist(spark, root), tables.tracked_contracts(spark, root),
                          tables.lexicon(spark, root), tables.search_responses(spark, root),
                          broker.landed_source(root), broker.landed_source(root, "quote_responses"))
    folder = job_folder(spark, "system")
    return landed_to_marts(spark, inputs, folder, f"system_{folder.rpartition('-')[2]}")
