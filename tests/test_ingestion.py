"""Ingestion jobs checked against a plain-Python reading of the landed responses."""

from __future__ import annotations

import json
import math
import re

import duckdb
import pytest

from moodtick.plans import ingestion
from moodtick.sources import tables
from tests.conftest import data_root

ROOTS = ["sf0.01", "odd"]


def _rows(root: str, table: str) -> list[dict]:
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cols = [d[0] for d in rel.description]
    rows = [dict(zip(cols, r)) for r in rel.fetchall()]
    con.close()
    return rows


def _typed(value, kind):
    if value is None:
        return None
    if kind is str:
        return value if isinstance(value, str) else None
    if kind is int:
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            return value
        if isinstance(value, float) and value.is_integer():
            return int(value)
        return None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def brute_listings(root: str) -> list[tuple]:
    out = []
    for r in _rows(root, "search_responses"):
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("data"), dict):
            continue
        children = body["data"].get("children")
        if not isinstance(children, list):
            continue
        for pos, child in enumerate(children):
            d = child.get("data") if isinstance(child, dict) else None
            d = d if isinstance(d, dict) else {}
            out.append((r["response_id"], pos, r["subreddit"], r["keyword"], r["fetched_at"],
                        _typed(d.get("id"), str), _typed(d.get("title"), str),
                        _typed(d.get("selftext"), str), _typed(d.get("score"), int),
                        _typed(d.get("created_utc"), float)))
    return out


def _published_ids(root: str) -> set:
    ids = set()
    for r in _rows(root, "broker_records"):
        if r["topic"] != "forum-posts" or r["value"] is None:
            continue
        try:
            msg = json.loads(bytes(r["value"]).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(msg, dict) and isinstance(msg.get("post_id"), str):
            ids.add(msg["post_id"])
    return ids


def brute_collect(root: str) -> set:
    routes = {}
    for w in _rows(root, "watchlist"):
        for sub in set(w["subreddits"]):
            for kw in set(w["keywords"]):
                routes.setdefault((sub, kw), []).append(w)
    best = {}
    for (rid, pos, sub, kw, fetched, pid, title, selftext, score, created) in brute_listings(root):
        if pid is None:
            continue
        text = (title or "") + " " + (selftext or "")
        padded = " " + text.lower() + " "
        for w in routes.get((sub, kw), []):
            if not any(" " + k + " " in padded for k in w["keywords"]):
                continue
            key = (fetched, rid, w["priority"], pos)
            row = (pid, w["market_id"], sub, text, score if score is not None else 0, created,
                   fetched)
            if pid not in best or key < best[pid][0]:
                best[pid] = (key, row)
    seen = _published_ids(root)
    return {row for pid, (_, row) in best.items() if pid not in seen}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("scale", ROOTS)
def test_parse_post_listings_matches_json_reading(spark, scale):
    root = data_root(scale)
    got = sorted(tuple(r) for r in ingestion.parse_post_listings_report(spark, root).collect())
    want = sorted(brute_listings(root))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("scale", ROOTS)
def test_collect_posts_first_wins_and_skips_seen(spark, scale):
    root = data_root(scale)
    df = ingestion.collect_posts_report(spark, root)
    assert df.columns == ["post_id", "market_id", "subreddit", "text", "upvotes", "timestamp",
                          "ingested_at"]
    got = {tuple(r) for r in df.collect()}
    assert got == brute_collect(root)


@pytest.mark.parametrize("scale", ROOTS)
def test_newest_per_search_ranks(spark, scale):
    root = data_root(scale)
    per_pair = {}
    for row in brute_listings(root):
        sub, kw, pid, created = row[2], row[3], row[5], row[9]
        if pid is None or created is None:
            continue
        d = per_pair.setdefault((sub, kw), {})
        d[pid] = max(d.get(pid, created), created)
    want = set()
    for (sub, kw), posts in per_pair.items():
        ranked = sorted(posts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
        want |= {(sub, kw, i + 1, pid, c) for i, (pid, c) in enumerate(ranked)}
    got = {tuple(r) for r in ingestion.newest_per_search_report(spark, root).collect()}
    assert got == want


QUOTE_NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _quote_value(v):
    if v is None or v == "":
        return 0.0
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and QUOTE_NUMBER.match(v):
        return float(v)
    return None


def brute_price_rows(root: str) -> list[tuple]:
    tracked = {t["ticker"] for t in _rows(root, "tracked_contracts")}
    out = []
    for r in _rows(root, "quote_responses"):
        if r["status"] != 200 or r["ticker"] not in tracked or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        market = body.get("market", {})
        if not isinstance(market, dict):
            continue
        values = [_quote_value(market.get(k))
                  for k in ("yes_bid_dollars", "yes_ask_dollars", "volume_fp")]
        if any(v is None for v in values):
            continue
        title = market.get("title")
        out.append((r["ticker"], title if isinstance(title, str) else "", *values,
                    r["fetched_at"]))
    return out


@pytest.mark.parametrize("scale", ROOTS)
def test_price_snapshots_match_json_reading(spark, scale):
    root = data_root(scale)
    got = sorted(tuple(r) for r in ingestion.ingest_price_snapshots_report(spark, root).collect())
    assert got == sorted(brute_price_rows(root))


@pytest.mark.parametrize("scale", ROOTS)
def test_quote_health_adds_up(spark, scale):
    root = data_root(scale)
    rows = ingestion.quote_health_report(spark, root).collect()
    assert sum(r.used for r in rows) == len(brute_price_rows(root))
    for r in rows:
        assert r.used + r.untracked + r.failed_status + r.bad_body == r.responses


@pytest.mark.parametrize("scale", ROOTS)
def test_response_health_adds_up(spark, scale):
    root = data_root(scale)
    rows = ingestion.response_health_report(spark, root).collect()
    assert sum(r.responses for r in rows) == len(_rows(root, "search_responses"))
    assert sum(r.listed_posts for r in rows) == len(brute_listings(root))
    for r in rows:
        assert r.ok_responses + r.rate_limited + r.no_status + r.other_failures == r.responses


@pytest.mark.parametrize("scale", ROOTS)
def test_search_yield_new_posts_sum_to_collected(spark, scale):
    root = data_root(scale)
    rows = ingestion.search_yield_report(spark, root).collect()
    assert sum(r.new_posts for r in rows) == len(brute_collect(root))
    assert sum(r.listed for r in rows) == len(brute_listings(root))


def test_listings_keep_every_element_and_only_fields_of_the_right_type(spark):
    # Made-up response bodies, some deliberately malformed.
    post = '{"data": {"id": "p1", "title": 5, "score": "7", "created_utc": 12.5}}'
    bodies = ['{"data": {"children": [3, %s, null, "x", {"data": {"id": 9, "score": 2}}]}}' % post,
              '{"data": {"children": [%s]}} trailing' % post, "{'data': {'children': []}}",
              '{"data": {"children": {}}}', "", None, '[{"data": {"children": []}}]']
    responses = spark.createDataFrame(
        [(i, "s", "k", 200, body, 1.0) for i, body in enumerate(bodies)],
        "response_id long, subreddit string, keyword string, status int, body string, fetched_at double")
    rows = ingestion.parse_post_listings(responses).orderBy("position").collect()
    assert [(r.response_id, r.position, r.post_id, r.title, r.score, r.created_utc) for r in rows] == [
        (0, 0, None, None, None, None), (0, 1, "p1", None, None, 12.5), (0, 2, None, None, None, None),
        (0, 3, None, None, None, None), (0, 4, None, None, 2, None)]
