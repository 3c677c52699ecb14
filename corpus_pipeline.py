"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the landed tables.  All but the last return documents with the columns
they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.decontamination import benchmark_matches
from moodtick.llm.ngram_join import similar_documents
from moodtick.llm.packing import pack_documents
from moodtick.llm.personal_data import mask_personal_data, train_span_model
from moodtick.llm.toxicity import labelled_texts, train_toxicity
from moodtick.session import freeze

TOXIC_FROM = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC_FROM``; all of them if the labels
    can't tell toxic texts from others.  Null and empty texts get the base rate."""
    model = train_toxicity(labelled_texts(docs, _table(spark, root, "labels")))
    return docs.where(model.score(docs["text"]) < TOXIC_FROM) if model.tells_apart else docs


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Copies of that row leave one.  Rows with a null id stay only if no document of
    their group has an id.
    """
    groups = similar_documents(docs).select(F.col("doc_id").alias("id"), "class_id").distinct()
    first = groups.where(F.col("id").eqNullSafe(F.col("class_id"))).select("id")
    return docs.join(first.distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").dropDuplicates()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(benchmark_matches(docs["text"], _table(spark, root, "benchmark"))) == 0)


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    masked = docs.withColumn("text", mask_personal_data(docs["text"], train_span_model(docs)))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir), name)
    return docs
