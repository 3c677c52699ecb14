"""Does sentiment say anything about the price?  Reports that test it over all events.

Both work on one row per event and hour.  Posts and quotes are aggregated to that
grain first, so the joins are equi-joins on (event, hour) and a window holds one
event's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.functions import time as tf
from moodtick.operators import aggregates
from moodtick.plans.marts import staged_posts_of
from moodtick.plans.post_analytics import trailing_anomaly_flags_report
from moodtick.plans.price_reports import implied_value_by_event_of

DIRECTIONS = ("positive", "negative")
MIN_HISTORY = 3


def _hourly_prices(implied: DataFrame) -> DataFrame:
    return implied.select(F.col("event_ticker").alias("market_id"),
                          tf.timestamp_to_seconds(F.col("price_hour")).alias("h"),
                          F.col("implied_value").alias("p"))


def price_around_anomalies(signals: DataFrame, implied: DataFrame, reach: int = 24) -> DataFrame:
    """Mean change of an event's implied value from the hour of a sentiment anomaly to
    each hour up to ``reach`` before and after it, by the direction of the anomaly.

    ``usual_change`` is the same mean over all priced hours, to tell a reaction from
    drift.  Every direction and offset has a row, also without any signal.  All
    figures come from one aggregation over the price changes.
    """
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    prices = _hourly_prices(implied)
    later = (prices.select("market_id", F.col("h").alias("_at"), F.col("p").alias("_p"),
                           F.explode(offsets).alias("offset_hours"))
             .withColumn("h", F.col("_at") - F.col("offset_hours") * tf.SECONDS_PER_HOUR))
    moods = signals.select(
        "market_id", tf.timestamp_to_seconds(F.col("window_hour")).alias("h"),
        F.when(F.col("avg_sentiment_score") > F.col("mean_sentiment"), DIRECTIONS[0])
        .otherwise(DIRECTIONS[1]).alias("direction"))
    changes = (prices.join(moods, ["market_id", "h"], "left").join(later, ["market_id", "h"])
               .withColumn("change", F.col("_p") - F.col("p")))

    def of(direction: str) -> F.Column:
        change = F.when(F.col("direction") == direction, F.col("change"))
        return F.struct(F.lit(direction).alias("direction"), F.count(change).alias("signals"),
                        F.avg(change).alias("mean_change"),
                        F.stddev_samp(change).alias("stddev_change"))

    found = changes.groupBy("offset_hours").agg(F.array(*[of(d) for d in DIRECTIONS]).alias("_found"),
                                                F.avg("change").alias("usual_change"))
    every = (signals.sparkSession.range(1)
             .select(F.explode(offsets).alias("offset_hours"))
             .select("offset_hours", F.explode(F.array(*map(F.lit, DIRECTIONS))).alias("direction")))
    own = F.element_at(F.filter("_found", lambda f: f["direction"] == F.col("direction")), 1)
    return (every.join(found, "offset_hours", "left").withColumn("_own", own)
            .select("direction", "offset_hours",
                    F.coalesce("_own.signals", F.lit(0).cast("long")).alias("signals"),
                    "_own.mean_change", "_own.stddev_change", "usual_change"))


def sentiment_forecast_test(market_hours: DataFrame, implied: DataFrame) -> DataFrame:
    """Per event, the mean squared error of next-hour price forecasts with and without
    sentiment; sentiment helps where ``mse_sentiment`` is the smaller.

    Each hour's move is forecast from the event's earlier days only: by their mean
    move, and by the least-squares line of the move on the hour's sentiment.  Hours
    with under ``MIN_HISTORY`` earlier samples, or whose earlier sentiment never
    varied, are not forecast.  The running moments come from one growing window.
    """
    prices = _hourly_prices(implied)
    following = prices.select("market_id", (F.col("h") - tf.SECONDS_PER_HOUR).alias("h"),
                              F.col("p").alias("_next"))
    samples = (market_hours.filter(F.col("avg_sentiment_score").isNotNull())
               .select("market_id", F.col("hour_seconds").alias("h"),
                       F.col("avg_sentiment_score").alias("s"))
               .join(prices, ["market_id", "h"]).join(following, ["market_id", "h"])
               .select("market_id", "s", (F.col("_next") - F.col("p")).alias("y"),
                       F.floor(F.col("h") / tf.SECONDS_PER_DAY).alias("day")))
    earlier = (Window.partitionBy("market_id").orderBy("day")
               .rangeBetween(Window.unboundedPreceding, -1))
    known = samples.select(
        "*", F.count("y").over(earlier).alias("n"), F.avg("y").over(earlier).alias("mean_y"),
        F.avg("s").over(earlier).alias("mean_s"), F.var_samp("s").over(earlier).alias("var_s"),
        F.covar_samp("s", "y").over(earlier).alias("cov"),
        (F.min("s").over(earlier) < F.max("s").over(earlier)).alias("varied"))
    slope = F.try_divide(F.col("cov"), F.col("var_s"))
    line = F.col("mean_y") + slope * (F.col("s") - F.col("mean_s"))
    return (known.filter((F.col("n") >= MIN_HISTORY) & F.col("varied"))
            .groupBy("market_id")
            .agg(F.count(F.lit(1)).alias("forecasts"),
                 F.avg(F.pow(F.col("y") - F.col("mean_y"), 2)).alias("mse_mean"),
                 F.avg(F.pow(F.col("y") - line, 2)).alias("mse_sentiment")))


# Jobs over the landed tables.

def price_around_anomalies_report(spark: SparkSession, root: str) -> DataFrame:
    return price_around_anomalies(trailing_anomaly_flags_report(spark, root),
                                  implied_value_by_event_of(spark, root))


def sentiment_forecast_test_report(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_forecast_test(aggregates.market_hours(staged_posts_of(spark, root)),
                                   implied_value_by_event_of(spark, root))
