"""Anomaly detection over hourly sentiment and volume.

Baselines are per-market statistics.  They are computed by a ``groupBy``
(one row per market) and joined back; the joined side is as small as the
number of markets, so AQE broadcasts it at run time instead of shuffling the
hourly rows.  Trailing baselines use range frames over the market's hours,
which are pre-aggregated, so a window partition holds hours, never posts.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.values import abs_z_score, z_score
from moodtick.session import freeze, job_folder

DEFAULT_THRESHOLD = 2.0


def market_baseline(hourly: DataFrame, value: str = "avg_sentiment_score",
                    mean_name: str = "mean_sentiment",
                    stddev_name: str = "stddev_sentiment") -> DataFrame:
    """Per market, the all-history mean and sample deviation of ``value``."""
    return (hourly.filter(F.col("market_id").isNotNull())
            .groupBy("market_id")
            .agg(F.avg(value).alias(mean_name), F.stddev_samp(value).alias(stddev_name)))


def attach_baseline(hourly: DataFrame, baseline: DataFrame) -> DataFrame:
    """Inner equi-join of rows to their market's statistics; NULL markets drop."""
    return hourly.join(baseline, "market_id")


def filter_outliers(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    column: str = "z_score") -> DataFrame:
    """Rows whose score is strictly above the threshold; NULL never passes."""
    return scored.filter(F.col(column) > threshold)


def newest_first(mart: DataFrame, column: str = "window_hour") -> DataFrame:
    """Order by hour, newest first, NULL hours first."""
    return mart.orderBy(F.col(column).desc_nulls_first())


def anomaly_flags(hourly: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hourly rows further than ``threshold`` deviations from their market's
    all-history mean (the row itself included)."""
    scored = (attach_baseline(hourly, market_baseline(hourly))
              .withColumn("z_score", abs_z_score(F.col("avg_sentiment_score"),
                                                 F.col("mean_sentiment"),
                                                 F.col("stddev_sentiment"))))
    flagged = filter_outliers(scored, threshold).select(
        "market_id", "window_hour", "avg_sentiment_score", "post_count", "mean_sentiment",
        "stddev_sentiment", "z_score")
    return newest_first(flagged)


def trailing_anomaly_flags(market_hours: DataFrame, lookback_hours: int = 168,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flag market hours far from the market's previous ``lookback_hours``.

    The baseline frame ends one second before the hour, so it never looks
    ahead and new hours leave old flags unchanged.
    """
    w = (Window.partitionBy("market_id").orderBy("hour_seconds")
         .rangeBetween(-lookback_hours * 3600, -1))
    scored = (market_hours
              .withColumn("baseline_hours", F.count("avg_sentiment_score").over(w))
              .withColumn("mean_sentiment", F.avg("avg_sentiment_score").over(w))
              .withColumn("stddev_sentiment", F.stddev_samp("avg_sentiment_score").over(w))
              .withColumn("z_score", abs_z_score(F.col("avg_sentiment_score"),
                                                 F.col("mean_sentiment"),
                                                 F.col("stddev_sentiment"))))
    return filter_outliers(scored, threshold).select(
        "market_id", "window_hour", "avg_sentiment_score", "post_count", "baseline_hours",
        "mean_sentiment", "stddev_sentiment", "z_score")


def volume_anomaly_flags(market_hours: DataFrame,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Market hours whose post count bursts above the market's usual volume."""
    baseline = market_baseline(market_hours, "post_count", "mean_count", "stddev_count")
    scored = (attach_baseline(market_hours, baseline)
              .withColumn("z_score", z_score(F.col("post_count"), F.col("mean_count"),
                                             F.col("stddev_count"))))
    return filter_outliers(scored, threshold).select(
        "market_id", "window_hour", "post_count", "mean_count", "stddev_count", "z_score")


def spread_anomaly_flags(bars: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Contract hours whose mean bid-ask spread bursts above the contract's
    usual spread: a liquidity warning to read beside the sentiment flags.

    ``bars`` has one row per contract and hour, so the per-contract baseline
    is one partial aggregation over hours and the join back is against one
    row per contract."""
    baseline = market_baseline(bars, "avg_spread", "mean_spread", "stddev_spread")
    scored = (attach_baseline(bars.filter(F.col("avg_spread").isNotNull()), baseline)
              .withColumn("z_score", z_score(F.col("avg_spread"), F.col("mean_spread"),
                                             F.col("stddev_spread"))))
    return filter_outliers(scored, threshold).select(
        "market_id", "price_hour", "quotes", "avg_spread", "mean_spread", "stddev_spread",
        "z_score")


# Per market, the rounds played in one step, the value range of the rows open before
# the first of them, and, while the market still moves, the range and number of the
# rows open before the last.
ROUNDS = ("market_id string, from_lo double, from_hi double, "
          "rounds array<struct<round: int, mean: double, std: double>>, "
          "moving boolean, lo double, hi double, n long")
# Value bins per market and step.
BINS = 256


def robust_anomaly_flags(hourly: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Iterative flags: each round recomputes every market's baseline without
    the rows flagged so far, until a round flags nothing.

    |x - mean| / deviation grows away from the mean, so the rows that a round
    leaves open in a market always form one value range.  Each step bins every
    moving market's open rows by the last round's z-score and plays rounds over
    the bins, one small task per market, until a cut-off falls inside a bin,
    which the next step resolves.  The driver only asks whether any market still
    moves.  A final join gives each row the round that flagged it.  A market with
    a NaN or infinite value has a NaN deviation, which flags all its rows at once.
    """
    keys = ["market_id", "subreddit", "window_hour", "avg_sentiment_score"]
    rows = freeze(hourly.filter(F.col("market_id").isNotNull()).select(*keys),
                  "robust-flags-input")
    value = F.col("avg_sentiment_score")
    spark = rows.sparkSession
    folder, step = job_folder(spark, "robust-flags-rounds"), 0

    def flagged_by(played: F.Column) -> F.Column:
        return F.coalesce(abs_z_score(value, played["mean"], played["std"]) > threshold,
                          F.lit(False))

    def play(bins: pd.DataFrame) -> pd.DataFrame:
        return _play_rounds(bins, threshold)

    lo, hi = F.min(value), F.max(value)
    first = F.struct(F.lit(1).alias("round"), F.avg(value).alias("mean"),
                     F.stddev_samp(value).alias("std"))
    state = rows.groupBy("market_id").agg(
        lo.alias("from_lo"), hi.alias("from_hi"), F.array(first).alias("rounds"),
        F.coalesce(F.stddev_samp(value) > 0, F.lit(False)).alias("moving"),
        lo.alias("lo"), hi.alias("hi"), F.count(value).alias("n"))
    while True:
        path = f"{folder}/step={step}"
        state.write.parquet(path)
        moving = spark.read.schema(ROUNDS).parquet(path).filter("moving")
        if moving.isEmpty():
            break
        moving = moving.select("market_id", "lo", "hi", "n",
                               F.element_at("rounds", -1).alias("last"))
        last, half = F.col("last"), BINS // 2
        share = F.least(F.lit(1.0), F.abs(value - last["mean"]) / last["std"] / F.lit(threshold))
        place = F.least(F.lit(half - 1), F.floor(share * half).cast("int"))
        slot = F.when(value < last["mean"], -1 - place).otherwise(place)
        state = (rows.join(moving, "market_id")
                 .filter(value.between(F.col("lo"), F.col("hi")) & ~flagged_by(last))
                 .groupBy("market_id", F.col("n").alias("n_before"),
                          last["round"].alias("last_round"), slot.alias("slot"))
                 .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                      (F.var_pop(value) * F.count(value)).alias("m2"),
                      lo.alias("lo"), hi.alias("hi"))
                 .groupBy("market_id").applyInPandas(play, ROUNDS))
        step += 1
    played = spark.read.schema(ROUNDS).parquet(folder).select(
        "market_id", "from_lo", "from_hi", "rounds")
    hit = F.try_element_at(F.filter("rounds", flagged_by), F.lit(1))
    # Only the step that flagged a row both covers its value and has a round against it.
    return (rows.join(played, "market_id")
            .filter(value.between(F.col("from_lo"), F.col("from_hi")))
            .withColumn("hit", hit).filter(F.col("hit").isNotNull())
            .select(*keys, F.col("hit.round").alias("flag_round"),
                    abs_z_score(value, F.col("hit.mean"), F.col("hit.std")).alias("z_score")))


def _merged(parts: list) -> tuple[int, float | None, float | None]:
    """Count, mean and sample deviation of bins ``(n, mean, m2, lo, hi)``
    (pairwise merge of count, mean and sum of squared deviations)."""
    n, mean, m2 = 0, 0.0, 0.0
    for bn, bmean, bm2, _, _ in parts:
        total = n + bn
        delta = bmean - mean
        mean += delta * bn / total
        m2 += bm2 + delta * delta * n * bn / total
        n = total
    if n == 0:
        return 0, None, None
    return n, mean, (math.sqrt(m2 / (n - 1)) if n > 1 else None)


def _play_rounds(bins: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Play rounds of one market over the value bins of its open rows.

    A bin is settled for a round when its lowest and highest values agree on
    being flagged, since every value between them then agrees too.  The market
    stops when a round flags nothing, and moves on to the next step when a
    round's cut-off falls inside a bin.
    """
    def flags(x: float, mean: float, std: float) -> bool:
        return abs(x - mean) / std > threshold

    bins = bins.sort_values("slot")
    n_before, round_no = int(bins["n_before"].iloc[0]), int(bins["last_round"].iloc[0])
    # A bin of two rows is known exactly: its lowest and highest value.
    parts = [q for p in bins[["n", "mean", "m2", "lo", "hi"]].itertuples(index=False, name=None)
             for q in ([(1, p[3], 0.0, p[3], p[3]), (1, p[4], 0.0, p[4], p[4])]
                       if p[0] == 2 else [p])]
    span = min(p[3] for p in parts), max(p[4] for p in parts)
    rounds, resume = [], (False, None, None, None)
    while (n := sum(p[0] for p in parts)) != n_before:
        round_no += 1
        _, mean, std = _merged(parts)
        rounds.append({"round": round_no, "mean": mean, "std": std})
        if not std:
            break
        ends = [(flags(p[3], mean, std), flags(p[4], mean, std)) for p in parts]
        if any(low != high or (low and p[3] < mean < p[4]) for p, (low, high) in zip(parts, ends)):
            resume = True, min(p[3] for p in parts), max(p[4] for p in parts), n
            break
        n_before, parts = n, [p for p, (low, _) in zip(parts, ends) if not low]
    return pd.DataFrame([(bins["market_id"].iloc[0], *span, rounds, *resume)],
                        columns=["market_id", "from_lo", "from_hi", "rounds", "moving", "lo",
                                 "hi", "n"])
