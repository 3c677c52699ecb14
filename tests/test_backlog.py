"""Stored models after a backlog equal models built from everything at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodtick import schemas
from moodtick.operators import aggregates, incremental, staging
from moodtick.plans import backlog
from moodtick.plans.marts import mart_frames
from moodtick.session import job_folder
from moodtick.sources import tables
from tests.conftest import data_root


def assert_same_rows(found, expected, name):
    """Equal as multisets, floats up to their last digits."""
    exact = lambda row: tuple(str(v) for v in row if not isinstance(v, float))
    coarse = lambda row: tuple(round(v, 6) for v in row if isinstance(v, float))
    found, expected = (sorted(map(tuple, frame.collect()), key=lambda r: (exact(r), coarse(r)))
                       for frame in (found, expected))
    assert len(found) == len(expected), name
    for a, b in zip(found, expected):
        assert exact(a) == exact(b), name
        assert [v for v in a if isinstance(v, float)] == pytest.approx([v for v in b if isinstance(v, float)]), name


@pytest.mark.parametrize("scale,low,high", [("sf0.001", 1767571200, 1767830400), ("odd", 1768000000, 1770000000)])
def test_models_equal_a_full_build_and_other_parts_stay(spark, scale, low, high):
    root = data_root(scale)
    posts, prices = tables.raw_posts(spark, root), tables.raw_prices(spark, root)
    late = lambda column: F.coalesce(F.col(column).between(low, high), F.lit(False))
    store = backlog.ModelStore(job_folder(spark, "models"))
    backlog.build_store(spark, store, posts.where(~late("ingested_at")), prices.where(~late("timestamp")))
    files = lambda name: {r.f for r in spark.read.parquet(store.path(name)).select(F.input_file_name().alias("f"))
                          .distinct().collect()}
    before = {name: files(name) for name in ("hourly_sentiment", "daily_summary", "sentiment_vs_price")}
    batch = posts.where(late("ingested_at")), prices.where(late("timestamp"))
    assert batch[0].count() and batch[1].count()
    assert backlog.absorb_backlog(spark, store, 1, *batch)

    staged = staging.staged_posts(posts)
    hourly = aggregates.hourly_sentiment(staged)
    expected = {"staged_posts": staged, "hourly_sentiment": hourly, **mart_frames(hourly, prices)}
    for name, frame in expected.items():
        found = getattr(store, name)(spark)
        assert found.columns == frame.columns
        assert_same_rows(found, frame, name)
    after = {name: files(name) for name in before}
    if scale == "sf0.001":
        assert all(before[name] & after[name] and before[name] != after[name] for name in before)
    assert not backlog.absorb_backlog(spark, store, 1, *batch)
    assert {name: files(name) for name in before} == after
    overview = backlog.store_overview(spark, store)
    assert overview.count() == hourly.count()
    assert overview.where("anomaly").count() == expected["anomaly_flags"].count()


def test_touched_buckets_read_the_old_posts_once(spark):
    post = lambda i, at, got: (i, "M", "forum", "made-up text", 1, at * 3600.0, got, "neutral", 0.0)
    parts = {"old": [post("moves", 5, 9.0), post("moves", 6, 8.0), post("stays", 7, 1.0), post("other", 8, 1.0), post(None, 9, 1.0)],
             "new": [post("moves", 3, 4.0), post("stays", 2, None), post("new", 4, 4.0), post(None, 1, 1.0)]}
    frames = {}
    for name, rows in parts.items():
        path = job_folder(spark, name)
        spark.createDataFrame(rows, schemas.RAW_POSTS).coalesce(1).write.parquet(path)
        frames[name] = spark.read.schema(schemas.RAW_POSTS).parquet(path)
    touched = incremental.touched_buckets(frames["old"], frames["new"])
    assert sorted(r.window_hour.hour for r in touched.collect()) == [3, 4, 6, 7]
    plan = touched._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == 3  # The old posts, the batch's ids and the batch.
