"""Each operator applied to its whole table with production parameters.

Every function takes a session and the folder that holds the landed tables and
returns the operator's full result, reduced to ids, numbers and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.class_lm import score_documents
from moodtick.llm.decontamination import benchmark_matches
from moodtick.llm.html_extraction import extract_main_text, train_extractor
from moodtick.llm.language_id import train_language_model
from moodtick.llm.ngram_join import similar_documents
from moodtick.llm.packing import pack_documents
from moodtick.llm.personal_data import KINDS, find_personal_data, train_span_model
from moodtick.llm.phrase_mining import collocations
from moodtick.llm.substring_dedup import remove_repeated_passages
from moodtick.llm.suffix_dedup import remove_repeated_bytes
from moodtick.llm.topk_search import top_k_by_inner_product
from moodtick.llm.toxicity import labelled_texts, train_toxicity

TOXIC_FROM = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 35-word windows that repeat."""
    kept = remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without all copies of repeated 400-byte strings."""
    kept = remove_repeated_bytes(_table(spark, root, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates and its number of similar documents."""
    return similar_documents(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the best window."""
    docs = _table(spark, root, "documents")
    held = benchmark_matches(docs["text"], _table(spark, root, "benchmark"))
    return docs.select("doc_id", F.inline(held))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = train_toxicity(labelled_texts(docs, labels.where(_fold(4) != 2)))
    scored = docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                         model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the languages outside the held-out fold."""
    docs = _table(spark, root, "documents")
    model = train_language_model(docs.where(_fold(5) != 0))
    found = docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
                        model.predict(docs["text"]).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best-scoring other vectors of every twentieth vector."""
    return top_k_by_inner_product(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, root, "pages")
    found = pages.select("page_id", "url", extract_main_text(pages["html"], train_extractor(pages)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from those outside the held-out fold."""
    docs = _table(spark, root, "documents")
    scored = score_documents(docs, _fold(5) != 1)
    return scored.select("doc_id", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", find_personal_data(docs["text"], train_span_model(docs)).alias("spans"))
    fixed = F.filter("spans", lambda s: s["base"])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations(_table(spark, root, "documents"))
