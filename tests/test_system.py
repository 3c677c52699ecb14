"""The whole system in one run equals its parts, and running it again adds nothing."""

from __future__ import annotations

from collections import Counter

import pytest

from moodtick import schemas
from moodtick.plans import system
from moodtick.plans.ingestion import collect_posts_report
from moodtick.plans.marts import sentiment_vs_price
from moodtick.session import job_folder
from moodtick.sources import tables
from tests.conftest import data_root


def rounded(frame):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in frame.collect())


def test_tables_landed_as_folders_of_files(spark):
    root = job_folder(spark, "landed")
    for name in ("watchlist", "tracked_contracts", "lexicon", "search_responses", "quote_responses", "broker_records"):
        tables.read_table(spark, data_root("sf0.001"), name).repartition(2).write.parquet(f"{root}/{name}.parquet")
    expected = rounded(system.landed_to_marts_report(spark, data_root("sf0.001")))
    assert expected and rounded(system.landed_to_marts_report(spark, root)) == expected


def test_table_of_batches_before_the_first_batch(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS no_batches")
    found = tables.register_batches(spark, "no_batches.posts", job_folder(spark, "none"), schemas.RAW_POSTS, ["origin string"])
    assert found.columns == schemas.RAW_POSTS.fieldNames() and found.isEmpty()
