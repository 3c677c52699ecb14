"""Scoring jobs: score post texts with the lexicon and audit stored labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.values import sentiment_label
from moodtick.operators.joins import spread_for_cpu
from moodtick.operators.scoring import lexicon_scorer
from moodtick.sources import tables


def lexicon_polarity(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct non-null text with its score and label.

    Texts are deduplicated before scoring, so copies are scored once.
    """
    scorer = lexicon_scorer(lexicon)
    distinct = texts.select("text").filter(F.col("text").isNotNull()).distinct()
    return (distinct.withColumn("sentiment_score", scorer(F.col("text")))
            .withColumn("sentiment", sentiment_label(F.col("sentiment_score"))))


def lexicon_polarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw post text scored with the lexicon."""
    return lexicon_polarity(tables.raw_posts(spark, root), tables.lexicon(spark, root))


def label_agreement(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cross-tabulate stored labels against the lexicon's labels.

    Scoring is a map-side expression; the cross-tab is a tiny aggregation.
    """
    scorer = lexicon_scorer(lexicon)
    rescored = spread_for_cpu(raw).select(
        F.col("sentiment").alias("stored_label"), "sentiment_score",
        scorer(F.col("text")).alias("rescored_score"))
    return (rescored.withColumn("rescored_label", sentiment_label(F.col("rescored_score")))
            .groupBy("stored_label", "rescored_label")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.avg("sentiment_score").alias("mean_stored_score"),
                 F.avg("rescored_score").alias("mean_rescored_score")))


def label_agreement_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored sentiment labels of raw posts against the lexicon's labels."""
    return label_agreement(tables.raw_posts(spark, root), tables.lexicon(spark, root))
