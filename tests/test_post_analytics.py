"""Post analytics against their reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from moodtick.plans import post_analytics as pa
from moodtick.plans import post_analytics_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (pa.keyword_daily_counts_report, sql.KEYWORD_DAILY_COUNTS_SQL),
    (pa.watchlist_keyword_pruning_report, sql.WATCHLIST_KEYWORD_PRUNING_SQL),
    (pa.score_histogram_report, sql.SCORE_HISTOGRAM_SQL),
    (pa.rolling_24h_sentiment_report, sql.ROLLING_24H_SENTIMENT_SQL),
    (pa.trailing_anomaly_flags_report, sql.TRAILING_ANOMALY_FLAGS_SQL),
    (pa.volume_anomaly_flags_report, sql.VOLUME_ANOMALY_FLAGS_SQL),
    (pa.hourly_sentiment_change_report, sql.HOURLY_SENTIMENT_CHANGE_SQL),
    (pa.subreddit_divergence_report, sql.SUBREDDIT_DIVERGENCE_SQL),
    (pa.subreddit_share_daily_report, sql.SUBREDDIT_SHARE_DAILY_SQL),
    (pa.hour_of_day_profile_report, sql.HOUR_OF_DAY_PROFILE_SQL),
    (pa.crosspost_texts_report, sql.CROSSPOST_TEXTS_SQL),
    (pa.all_markets_sentiment_report, sql.ALL_MARKETS_SENTIMENT_SQL),
    (pa.relevance_rule_diff_report, sql.RELEVANCE_RULE_DIFF_SQL),
    (pa.engagement_leaders_report, sql.ENGAGEMENT_LEADERS_SQL),
    (pa.upvote_growth_report, sql.UPVOTE_GROWTH_SQL),
    (pa.top_terms_daily_report, sql.TOP_TERMS_DAILY_SQL),
    (pa.ingest_latency_quantiles_report, sql.INGEST_LATENCY_QUANTILES_SQL),
    (pa.sentiment_quantiles_report, sql.SENTIMENT_QUANTILES_SQL),
    (pa.approx_distinct_posts_report, sql.APPROX_DISTINCT_POSTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, query):
    root = data_root(scale)
    assert_same_rows(job(spark, root), query, root)


def brute_robust_flags_of(hourly: list, threshold: float = 2.0) -> dict:
    """Rounds played row by row over ``(market, subreddit, hour, value)``."""
    import statistics

    per_market = {}
    for market, sub, hour, avg in hourly:
        if market is not None and avg is not None:
            per_market.setdefault(market, []).append((sub, hour, avg))
    flags = {}
    for market, rows in per_market.items():
        open_rows, round_no = list(rows), 0
        while True:
            round_no += 1
            values = [r[2] for r in open_rows]
            if len(values) < 2:
                break
            mean, std = statistics.fmean(values), statistics.stdev(values)
            if std == 0:
                break
            new = [r for r in open_rows if abs(r[2] - mean) / std > threshold]
            if not new:
                break
            for sub, hour, avg in new:
                flags[(market, sub, hour)] = (avg, round_no, abs(avg - mean) / std)
            open_rows = [r for r in open_rows if r not in new]
    return flags


def test_robust_flags_many_rounds_ties_and_degenerate_markets(spark):
    import datetime
    import random

    from moodtick.operators import anomalies

    # Made-up hourly rows: a market whose geometric tail is peeled off one
    # row per round, a noisy market with repeated values, a constant market,
    # a single-row market and a row without a value.
    rng = random.Random(7)
    base = datetime.datetime(2024, 1, 1)
    rows = []
    def add(market, values):
        for i, v in enumerate(values):
            rows.append((market, f"s{i % 3}", base + datetime.timedelta(hours=i), v))
    add("tail", [0.0] * 40 + [1.5 ** k for k in range(1, 30)])
    add("noisy", [round(rng.gauss(0, 1), 1) for _ in range(500)] + [9.0, 9.0, -7.5])
    add("flat", [0.25] * 30)
    add("single", [3.0])
    add("gap", [None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 50.0])
    hourly = spark.createDataFrame(
        rows, "market_id string, subreddit string, window_hour timestamp_ntz, "
              "avg_sentiment_score double")
    want = brute_robust_flags_of(rows)
    got = {(r.market_id, r.subreddit, r.window_hour): (r.avg_sentiment_score, r.flag_round,
                                                       r.z_score)
           for r in anomalies.robust_anomaly_flags(hourly).collect()}
    assert max(rnd for _, rnd, _ in want.values()) >= 8
    assert set(got) == set(want)
    for key, (avg, rnd, z) in want.items():
        assert got[key][0] == avg and got[key][1] == rnd
        assert got[key][2] == pytest.approx(z, rel=1e-9)


def test_keyword_pruning_merges_repeated_markets_and_counts_sole_matches(spark):
    # Made-up posts and a watchlist that lists one market twice.
    staged = spark.createDataFrame(
        [("p1", "M1", "the rate cut odds rose"), ("p2", "M1", "a fed cut today"),
         ("p3", "M1", "nothing here"), ("p4", "M2", "rate cut"), ("p5", None, "rate cut")],
        "post_id string, market_id string, text string")
    watchlist = spark.createDataFrame(
        [("M1", ["rate cut", "rate cut odds"]), ("M1", ["fed cut", "rate cut"]),
         ("M2", ["rate cut", "never seen"]), (None, ["rate cut"])],
        "market_id string, keywords array<string>")
    got = {(r.market_id, r.keyword): (r.matched_posts, r.sole_matches, r.redundant)
           for r in pa.watchlist_keyword_pruning(staged, watchlist).collect()}
    assert got == {
        ("M1", "rate cut"): (1, 0, True),
        ("M1", "rate cut odds"): (1, 0, True),
        ("M1", "fed cut"): (1, 1, False),
        ("M2", "rate cut"): (1, 1, False),
        ("M2", "never seen"): (0, 0, True),
    }
