"""Maintenance jobs against reference SQL, round trips and rebuild equality."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moodtick.operators import aggregates, incremental, staging
from moodtick.sources import sinks
from moodtick.plans import maintenance, maintenance_sql, marts
from moodtick.session import job_folder
from moodtick.sources import tables
from tests.conftest import data_root
from tests.oracle import assert_same_rows

SCALES = ["sf0.01", "odd"]

CASES = [
    (maintenance.quarantine_invalid_posts_report, maintenance_sql.QUARANTINE_INVALID_POSTS_SQL),
    (maintenance.quarantine_bad_prices_report, maintenance_sql.QUARANTINE_BAD_PRICES_SQL),
    (maintenance.duplicate_delivery_report, maintenance_sql.DUPLICATE_DELIVERY_REPORT_SQL),
    (maintenance.compact_raw_posts_report, maintenance_sql.COMPACT_RAW_POSTS_SQL),
    (maintenance.hourly_sentiment_as_of_report, maintenance_sql.HOURLY_SENTIMENT_AS_OF_SQL),
    (maintenance.late_data_revisions_report, maintenance_sql.LATE_DATA_REVISIONS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


def _rows(frame):
    """Rows in a fixed order, with sums rounded past the reach of their order of addition."""
    return sorted(str([round(v, 7) if isinstance(v, float) else v for v in row]) for row in frame.collect())


def _split(raw, cutoff=maintenance.DEFAULT_CUTOFF):
    early = F.col("ingested_at") < cutoff
    return raw.filter(early), raw.filter(~F.coalesce(early, F.lit(False)))


def test_upsert_replaces_a_row_the_batch_outranks(spark):
    # Made-up rows: the batch carries an earlier-ingested copy of an id.
    cols = "post_id string, market_id string, subreddit string, text string, upvotes long, " \
           "timestamp double, ingested_at double, sentiment string, sentiment_score double"
    old = spark.createDataFrame([("a", "M", "s", "late copy", 5, 100.0, 500.0, "neutral", 0.0),
                                 ("b", "M", "s", "kept", 1, 100.0, 300.0, "positive", 0.5)], cols)
    batch = spark.createDataFrame([("a", "M", "s", "early copy", 2, 100.0, 200.0, "negative",
                                    -0.5),
                                   ("c", "M", "s", "new", None, 50.0, None, "neutral", 0.0),
                                   ("d", "M", "s", None, 1, 1.0, 1.0, "neutral", 0.0)], cols)
    target = job_folder(spark, "staged-upsert")
    incremental.write_staged_table(old, target)
    rows = {r.post_id: r for r in maintenance.upsert_staged_posts(spark, target, batch).collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert rows["a"].text == "early copy" and rows["b"].text == "kept"
    full = {r.post_id: tuple(r) for r in staging.staged_posts(old.unionByName(batch)).collect()}
    assert {k: tuple(v) for k, v in rows.items()} == full


def test_incremental_refresh_empties_an_hour_a_post_leaves(spark):
    # Made-up rows: a late, earlier-ingested copy moves a post to another hour.
    cols = "post_id string, market_id string, subreddit string, text string, upvotes long, " \
           "timestamp double, ingested_at double, sentiment string, sentiment_score double"
    old = spark.createDataFrame([("a", "M", "s", "t", 1, 3600.0, 900.0, "neutral", 0.0),
                                 ("b", "M", "s", "t", 1, 7300.0, 900.0, "neutral", 0.0)], cols)
    batch = spark.createDataFrame([("a", "M", "s", "t", 1, 7200.0, 100.0, "neutral", 0.0)], cols)
    target = job_folder(spark, "hourly-table")
    incremental.write_hourly_table(aggregates.hourly_sentiment(staging.staged_posts(old)), target)
    rows = maintenance.incremental_hourly_refresh(spark, target, old, batch).collect()
    assert [(r.window_hour.hour, r.post_count) for r in rows] == [(2, 2)]


@pytest.mark.parametrize("scale", SCALES)
def test_csv_export_round_trips(spark, scale):
    root = data_root(scale)
    folder = job_folder(spark, "csv")
    raw_posts, raw_prices = tables.raw_posts(spark, root), tables.raw_prices(spark, root)
    maintenance.export_marts_csv(spark, raw_posts, raw_prices, folder)
    report = {r.mart: r.row_count
              for r in maintenance.export_marts_csv(spark, raw_posts, raw_prices, folder).collect()}
    expected = {"daily_summary": marts.daily_summary_report,
                "anomaly_flags": marts.anomaly_flags_report,
                "sentiment_vs_price": marts.sentiment_vs_price_report}
    for name, job in expected.items():
        back = _rows(maintenance.read_mart_export(spark, folder, name))
        assert report[name] == len(back) and back == _rows(job(spark, root))
    part_folder = os.path.join(folder.removeprefix("file:"), "daily_summary")
    parts = [os.path.join(part_folder, p) for p in os.listdir(part_folder) if p.endswith(".csv")]
    with open(next(p for p in parts if os.path.getsize(p) > 0)) as f:
        assert f.readline().strip() == ",".join(
            marts.daily_summary_report(spark, root).columns)


def test_preview_prices_rows_come_from_the_table(spark):
    root = data_root("odd")
    rows = [tuple(r) for r in maintenance.preview_prices_report(spark, root).collect()]
    table = [tuple(r) for r in tables.raw_prices(spark, root).collect()]
    assert len(rows) == min(5, len(table))
    for r in set(rows):
        assert rows.count(r) <= table.count(r)


@pytest.mark.parametrize("scale", SCALES)
def test_republished_posts_match_decoded_records(spark, scale):
    import json

    from tests.test_ingestion import _rows, _typed

    root = data_root(scale)
    per_id = {}
    for r in _rows(root, "broker_records"):
        if r["topic"] != "forum-posts":
            continue
        try:
            msg = json.loads(bytes(r["value"]).decode("utf-8")) if r["value"] is not None else None
        except (ValueError, UnicodeDecodeError):
            msg = None
        msg = msg if isinstance(msg, dict) else {}
        pid = _typed(msg.get("post_id"), str)
        if pid is None:
            continue
        order = (r["broker_ts"].replace(tzinfo=None), r["topic_partition"], r["topic_offset"])
        per_id.setdefault(pid, []).append(
            (order, _typed(msg.get("market_id"), str), _typed(msg.get("upvotes"), int)))
    want = {}
    for pid, recs in per_id.items():
        if len(recs) < 2:
            continue
        recs.sort(key=lambda x: x[0])
        first, last = recs[0], recs[-1]
        gain = None if first[2] is None or last[2] is None else last[2] - first[2]
        want[pid] = (len(recs), first[0][0], last[0][0],
                     len({m for _, m, _ in recs if m is not None}), gain)
    got = {r.post_id: (r.records, r.first_broker_ts.replace(tzinfo=None),
                       r.last_broker_ts.replace(tzinfo=None), r.markets, r.upvote_gain)
           for r in maintenance.republished_posts_report(spark, root).collect()}
    assert got == want


def test_csv_keeps_spaces_quotes_breaks_and_nulls(spark):
    values = [" outer ", "", None, 'a "quoted", one', "two\nlines", "back\\slash"]
    frame = spark.createDataFrame(list(enumerate(values)), "i int, market_id string")
    folder = job_folder(spark, "csv")
    assert sinks.export_csv(frame, folder) == len(values)
    assert [r.market_id for r in sinks.read_csv_export(spark, folder, frame.schema).orderBy("i").collect()] == values
