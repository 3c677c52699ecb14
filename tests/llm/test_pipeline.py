"""Stages of the corpus pipeline over null, empty and repeated rows and missing labels."""

from __future__ import annotations

import pytest

import corpus_pipeline
from moodtick.session import job_folder

TEXTS = ["the cat sat on the mat and slept all day long", None, "", " \n", "the cat sat on the mat and slept all day long",
         "write to someone@example.com about rates", "a plain note on rates and votes"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up documents, and a folder with an empty labels table and one benchmark item."""
    root = job_folder(spark, "landed")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [(1, "a plain note on rates and votes")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    return root


def ids(frame):
    return sorted(row.doc_id for row in frame.collect())


def test_each_stage_keeps_clean_documents(spark, landed):
    docs = spark.read.parquet(f"{landed}/documents.parquet")
    assert ids(corpus_pipeline.drop_toxic(spark, docs, landed)) == [0, 1, 2, 3, 4, 5, 6]
    assert ids(corpus_pipeline.keep_one_of_similar(spark, docs, landed)) == [0, 1, 2, 3, 5, 6]
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, landed)) == [0, 1, 2, 3, 4, 5]
    masked = corpus_pipeline.mask_private(spark, docs, landed)
    texts = {row.doc_id: row.text for row in masked.collect()}
    assert masked.columns == docs.columns
    assert "someone@example.com" not in texts[5]
    assert [texts[i] or "" for i in (0, 1, 2, 3, 4, 6)] == [TEXTS[i] or "" for i in (0, 1, 2, 3, 4, 6)]


def test_all_stages_in_a_row(spark, landed):
    assert set(ids(corpus_pipeline.run(spark, landed))) == {0, 1, 2, 3, 5}
