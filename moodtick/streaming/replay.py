"""Score a stretch of the post topic again and replace its rows in the raw posts table.

The table has a row for every record of the topic, undecodable ones included, and
knows each row's partition and offset.  Its files are cut by partition and block of
offsets, so a replay rewrites only the blocks that it reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moodtick import schemas
from moodtick.operators.scoring import score_posts
from moodtick.session import freeze
from moodtick.sources import broker
from moodtick.streaming.topics import CATCH_UP

BLOCK_OFFSETS = 100_000
RECORD = ["topic_partition", "topic_offset"]
LAYOUT = ["record_partition", "offset_block"]

SCORED_RECORDS = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                               T.StructField("topic_offset", T.LongType()), *schemas.RAW_POSTS.fields])


def scored_records(records: DataFrame, scorer) -> DataFrame:
    """A scored row with partition and offset for each post record; others are all null, 0.0 and neutral."""
    return score_posts(broker.decode_posts(records), scorer).select(*SCORED_RECORDS.fieldNames())


def _laid_out(rows: DataFrame) -> DataFrame:
    block = F.floor(F.col("topic_offset") / BLOCK_OFFSETS).cast("long")
    return rows.select(*SCORED_RECORDS.fieldNames(), F.col("topic_partition").alias(LAYOUT[0]), block.alias(LAYOUT[1]))


def create_scored_table(rows: DataFrame, name: str) -> None:
    """Create the catalog table ``name`` from scored records, replacing an earlier one."""
    dealt = _laid_out(rows).hint("rebalance", *[F.col(c) for c in LAYOUT])
    dealt.write.mode("overwrite").format("parquet").partitionBy(*LAYOUT).saveAsTable(name)


def read_scored_table(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)  # a stream writes from a session of its own
    return spark.table(name).select(*SCORED_RECORDS.fieldNames())


def replace_scored(rows: DataFrame, name: str) -> None:
    """Put scored records in place of the table's rows for the same partitions and offsets."""
    spark = rows.sparkSession
    fresh = freeze(_laid_out(rows), "rescored-posts")
    if fresh.isEmpty():
        return
    reached = F.broadcast(fresh.select(*LAYOUT).distinct())  # one row for each block of offsets
    spark.catalog.refreshTable(name)
    others = (spark.table(name).join(reached, LAYOUT, "left_semi")
              .join(fresh.select(*RECORD), RECORD, "left_anti").select(*fresh.columns))
    # Written aside first: a table can't be overwritten while it is read.
    whole = freeze(others.unionByName(fresh), "rescored-blocks").hint("rebalance", *[F.col(c) for c in LAYOUT])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    whole.write.insertInto(name, overwrite=True)


def start_rescoring(spark: SparkSession, source: broker.TopicSource, scorer, since: float, table: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Replay the post topic from ``since`` (epoch seconds) with ``scorer`` into ``table``.

    Rows of earlier records stay as they are.  A replay that stopped goes on from its
    ``checkpoint``; with a new one it starts over and gives the same rows.
    """
    records = broker.read_topic_since(spark, source, broker.POST_TOPIC, since)
    return (scored_records(records, scorer).writeStream.queryName("rescore_posts")
            .foreachBatch(lambda batch, _: replace_scored(batch, table))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())
