"""A live board of hourly sentiment beside each event's implied value.

Posts and quotes arrive late, repeated and out of order, and a better copy of a post
may come after a worse one.  Two stateful streams therefore send *changes*: for each
post id, and for each contract and hour, the row that counts so far lives in the
state store, and when a better one arrives the old row is taken back and the new one
added.  Sums of changes are all that the board needs, so a micro-batch costs what it
carries, and no row is ever too late.

Sums are decimal, so that any batching gives the same board to the last digit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moodtick.functions import time as tf
from moodtick.operators import prices, staging
from moodtick.sources import broker, sinks
from moodtick.streaming.topics import CATCH_UP, StreamOutput, decoded_price_records, scored_post_records

EXACT = "decimal(38,15)"

POST_SUMS = "market_id string, subreddit string, hour long, posts long, score {0}, upvoted long, weighted {0}"
PRICE_SUMS = "market_id string, hour long, contracts long, bids {0}, implied {0}"


@dataclass(frozen=True)
class RunningSums:
    """Sums per key that micro-batches add to, kept as Parquet runs below ``path``.

    The run of batch ``n`` also holds the runs before it that a binary counter would
    carry into it.  So a board is the sum of at most log2(n) runs, each row is
    rewritten log2(n) times at most, and a replayed batch writes the same run again.
    """

    path: str
    schema: str
    keys: tuple[str, ...]

    def _runs(self, spark: SparkSession, last: int, down_to: int = -1) -> list[DataFrame]:
        """The runs that together cover the batches from ``last`` down to ``down_to``, exclusive."""
        found = []
        while last > down_to:
            found.append(spark.read.schema(self.schema).parquet(f"{self.path}/batch={last}"))
            last -= (last + 1) & -(last + 1)
        return found

    def _summed(self, rows: list[DataFrame]) -> DataFrame:
        every = reduce(DataFrame.unionByName, rows)
        sums = [c for c in every.columns if c not in self.keys]
        kinds = {f.name: f.dataType for f in every.schema}
        return (every.groupBy(*self.keys).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in sums])
                .where(F.greatest(F.lit(0), *[F.abs(c) for c in sums]) > 0))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add one batch of rows in the board's columns."""
        carried = batch_id - ((batch_id + 1) & -(batch_id + 1))
        earlier = self._runs(changes.sparkSession, batch_id - 1, carried)
        sinks.write_batch(self._summed([changes, *earlier]), batch_id, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The sums over all batches so far."""
        last = sinks.last_batch(spark, self.path)
        if last is None:
            return spark.createDataFrame([], self.schema)
        return self._summed(self._runs(spark, last))


def changes_of_first(rows: DataFrame, keys: list[str], order: list[Column], kept: Column) -> DataFrame:
    """Follow the first row of each key in a stream.

    The first row is the smallest by ``order`` (text or numbers, null last); of equal
    rows the one that came first stays.  Whenever it changes, ``kept`` of the old row is
    sent with ``weight`` -1 and that of the new one with 1.  ``kept`` is a struct; it
    arrives as JSON in ``row``.  Each key's first row stays in the state store.
    """
    kinds = rows.select(*order).schema
    order = [c.cast("string" if isinstance(f.dataType, T.StringType) else "double").alias(f"_by_{i}")
             for i, (c, f) in enumerate(zip(order, kinds))]
    fields = F.struct(*order, F.to_json(kept).alias("row"))
    state_schema = rows.select(fields.alias("f")).schema["f"].dataType
    numbers = {f.name for f in state_schema if isinstance(f.dataType, T.DoubleType)}
    # Every key is handed to Python by itself, column by column, so one text holds all fields.
    narrow = rows.select(*keys, F.to_json(fields).alias("fields"))

    def read(text: str) -> tuple:
        found = json.loads(text)
        row = [found.get(name) for name in state_schema.names]
        # JSON has no infinite numbers and no NaN, so those come as text.
        row = [float(v) if v is not None and name in numbers else v for name, v in zip(state_schema.names, row)]
        return tuple(None if v != v else v for v in row)

    def preference(row: tuple) -> list[tuple]:
        return [(v is None, v if v is not None else 0) for v in row[:-1]]

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = first = tuple(None if v != v else v for v in state.get) if state.exists else None
        for batch in batches:
            for row in map(read, batch["fields"].tolist()):
                if first is None or preference(row) < preference(first):
                    first = row
        if first is not held:
            state.update(first)
            sent = [held, first] if held else [first]
            yield pd.DataFrame({"weight": [-1, 1][-len(sent):], "row": [row[-1] for row in sent]})

    return narrow.groupBy(*keys).applyInPandasWithState(
        follow, "weight int, row string", state_schema, "update", GroupStateTimeout.NoTimeout)


def _hour(epoch: str) -> Column:
    seconds = tf.whole_seconds(F.col(epoch))
    return (seconds - F.pmod(seconds, F.lit(tf.SECONDS_PER_HOUR))).alias("hour")


def _weighted(value: Column) -> Column:
    return (value * F.col("weight")).try_cast(EXACT)


def post_changes(scored: DataFrame) -> DataFrame:
    """Changes to the posts that count: for each id the copy that staging keeps."""
    kept = F.struct("market_id", "subreddit", _hour("timestamp"), "upvotes", "sentiment_score")
    # Label and score follow from the text, so they never decide between copies.
    order = [F.col(c) for c in ("ingested_at", "market_id", "subreddit", "text", "upvotes", "timestamp")]
    return changes_of_first(staging.valid_posts(scored), ["post_id"], order, kept)


def post_sums(changes: DataFrame) -> DataFrame:
    row = F.from_json("row", "market_id string, subreddit string, hour long, upvotes long, sentiment_score double")
    posts = changes.select("weight", row.alias("r")).select("weight", "r.*")
    return posts.select(
        "market_id", "subreddit", "hour", F.col("weight").cast("long").alias("posts"),
        _weighted(F.col("sentiment_score")).alias("score"),
        F.when(F.col("upvotes").isNotNull(), F.col("weight")).otherwise(0).cast("long").alias("upvoted"),
        F.coalesce(_weighted(F.col("upvotes") * F.col("sentiment_score")), F.lit(0)).cast(EXACT).alias("weighted"))


def price_changes(decoded: DataFrame) -> DataFrame:
    """Changes to the quotes that count: for each contract and hour the latest, ties to the larger bid."""
    quotes = prices.ladder_quotes(decoded).withColumn("hour", _hour("timestamp"))
    return changes_of_first(quotes, ["market_id", "hour"], [-F.col("timestamp"), -F.col("yes_bid")],
                            F.struct("event_ticker", "hour", "outcome", "yes_bid"))


def price_sums(changes: DataFrame) -> DataFrame:
    row = F.from_json("row", "event_ticker string, hour long, outcome long, yes_bid double")
    quotes = changes.select("weight", row.alias("r")).select("weight", "r.*")
    return quotes.select(
        F.col("event_ticker").alias("market_id"), "hour", F.col("weight").cast("long").alias("contracts"),
        _weighted(F.col("yes_bid")).alias("bids"),
        _weighted(F.col("yes_bid") * F.col("outcome")).alias("implied"))


@dataclass(frozen=True)
class PriceBoard:
    """Where the board keeps the sums and the checkpoints of its two streams."""

    posts: StreamOutput
    prices: StreamOutput

    def post_sums(self) -> RunningSums:
        return RunningSums(self.posts.path, POST_SUMS.format(EXACT), ("market_id", "subreddit", "hour"))

    def price_sums(self) -> RunningSums:
        return RunningSums(self.prices.path, PRICE_SUMS.format(EXACT), ("market_id", "hour"))


def _start(changes: DataFrame, name: str, sums: Callable[[DataFrame], DataFrame], board: RunningSums,
           output: StreamOutput, trigger: dict | None) -> StreamingQuery:
    return (changes.writeStream.queryName(name).outputMode("update")
            .foreachBatch(lambda batch, batch_id: board.add(sums(batch), batch_id))
            .option("checkpointLocation", output.checkpoint).trigger(**(trigger or CATCH_UP)).start())


def start_price_board(spark: SparkSession, source: broker.TopicSource, scorer, board: PriceBoard,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the board's post stream and price stream, which run independently of each other."""
    posts = scored_post_records(broker.read_topic_stream(spark, source, [broker.POST_TOPIC]), scorer)
    quotes = decoded_price_records(broker.read_topic_stream(spark, source, [broker.PRICE_TOPIC]))
    return [_start(post_changes(posts), "board_posts", post_sums, board.post_sums(), board.posts, trigger),
            _start(price_changes(quotes), "board_prices", price_sums, board.price_sums(), board.prices, trigger)]


def read_price_board(spark: SparkSession, board: PriceBoard) -> DataFrame:
    """The board as of the last micro-batches: per market, subreddit and hour the posts'
    sentiment, beside the implied value of the market's event in that hour."""
    mean = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))
    quotes = (board.price_sums().read(spark).where("contracts > 0")
              .select("market_id", "hour", F.col("contracts").alias("contracts_quoted"),
                      F.col("implied").cast("double").alias("implied_value"),
                      mean("implied", "bids").alias("implied_normalized")))
    return (board.post_sums().read(spark).where("posts > 0").join(quotes, ["market_id", "hour"], "left")
            .select("market_id", "subreddit", tf.seconds_to_timestamp(F.col("hour")).alias("window_hour"),
                    mean("score", "posts").alias("avg_sentiment_score"), F.col("posts").alias("post_count"),
                    mean("weighted", "upvoted").alias("weighted_sentiment"),
                    "contracts_quoted", "implied_value", "implied_normalized"))
