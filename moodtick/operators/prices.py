"""Contract-price operators: implied expected outcome, outcome prices, bars.

A contract ``<event>-T<n>`` pays if the event's outcome is n, so its bid is
the market's probability of n and Σ bid x n over the ladder is the
market-implied expected outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions import time as tf
from moodtick.functions.values import contract_event, contract_outcome


def hourly_implied_value(staged_prices: DataFrame, contracts: dict[str, str]) -> DataFrame:
    """Implied value and outcome prices per hour in one aggregation."""
    outcome = contract_outcome(F.col("market_id"))
    return staged_prices.groupBy("price_hour").agg(
        F.sum(F.col("yes_bid") * outcome).alias("implied_expected_cuts"),
        *[F.max(F.when(F.col("market_id") == ticker, F.col("yes_bid"))).alias(name)
          for name, ticker in contracts.items()])


def latest_quote_per_hour(prices: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Keep one row per contract and price hour: the latest, ties to the larger bid."""
    latest = F.max(F.struct(F.col(time_col).alias("t"), F.col("yes_bid").alias("b"),
                            F.struct(*[F.col(c) for c in prices.columns]).alias("row")))
    return (prices.groupBy("market_id", "price_hour").agg(latest.alias("_latest"))
            .select("_latest.row.*"))


def ladder_quotes(raw_prices: DataFrame) -> DataFrame:
    """Usable ladder quotes: a ``-T<n>`` ticker, a bid and a time, with event,
    outcome and price hour attached."""
    return (raw_prices
            .filter(F.col("market_id").rlike(r"-T[0-9]+$") & F.col("yes_bid").isNotNull()
                    & F.col("timestamp").isNotNull())
            .select("market_id", "yes_bid", "timestamp",
                    contract_event(F.col("market_id")).alias("event_ticker"),
                    contract_outcome(F.col("market_id")).alias("outcome"),
                    tf.epoch_hour(F.col("timestamp")).alias("price_hour")))


def implied_value_by_event(raw_prices: DataFrame) -> DataFrame:
    """Per event and hour, the implied outcome from each contract's latest quote.

    Repeated polls within the hour count once.  ``implied_normalized`` divides
    by the summed bids, NULL when they sum to 0.
    """
    kept = latest_quote_per_hour(ladder_quotes(raw_prices))
    return (kept.groupBy("event_ticker", "price_hour")
            .agg(F.count(F.lit(1)).alias("contracts_quoted"),
                 F.sum("yes_bid").alias("bid_sum"),
                 F.sum(F.col("yes_bid") * F.col("outcome")).alias("implied_value"))
            .withColumn("implied_normalized",
                        F.try_divide(F.col("implied_value"), F.col("bid_sum"))))


def contract_hourly_bars(raw_prices: DataFrame) -> DataFrame:
    """Hourly bid bars per contract: count, open/high/low/close, mean spread
    and the volume of the closing quote."""
    quotes = (raw_prices.filter(F.col("timestamp").isNotNull() & F.col("yes_bid").isNotNull())
              .withColumn("price_hour", tf.epoch_hour(F.col("timestamp"))))
    first = F.min(F.struct(F.col("timestamp").alias("t"), F.col("yes_bid").alias("b")))
    last = F.max(F.struct(F.col("timestamp").alias("t"), F.col("yes_bid").alias("b"),
                          F.col("volume").alias("v")))
    return (quotes.groupBy("market_id", "price_hour")
            .agg(F.count(F.lit(1)).alias("quotes"), first.alias("_open"),
                 F.max("yes_bid").alias("high_bid"), F.min("yes_bid").alias("low_bid"),
                 last.alias("_close"),
                 F.avg(F.col("yes_ask") - F.col("yes_bid")).alias("avg_spread"))
            .select("market_id", "price_hour", "quotes",
                    F.col("_open.b").alias("open_bid"), "high_bid", "low_bid",
                    F.col("_close.b").alias("close_bid"), "avg_spread",
                    F.col("_close.v").alias("close_volume")))


def price_gaps(raw_prices: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per event and polled hour, the tracked ladder contracts with no quote.

    The ladder join is an equi-join on the event with a bounded ladder size.
    """
    ladder = tracked.select("ticker", "event_ticker").distinct()
    quoted = (raw_prices.filter(F.col("timestamp").isNotNull())
              .select(F.col("market_id").alias("ticker"),
                      tf.epoch_hour(F.col("timestamp")).alias("price_hour"))
              .join(ladder, "ticker")
              .distinct())
    polled_hours = quoted.select("event_ticker", "price_hour").distinct()
    expected = polled_hours.join(ladder, "event_ticker")
    return (expected.join(quoted, ["event_ticker", "price_hour", "ticker"], "left_anti")
            .select("event_ticker", "price_hour", F.col("ticker").alias("missing_ticker")))
