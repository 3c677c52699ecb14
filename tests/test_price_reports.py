"""Price reports against reference SQL; the regression against a direct solve."""

from __future__ import annotations

import math

import numpy as np
import pytest

from moodtick.plans import price_reports as pr
from moodtick.plans import price_reports_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (pr.implied_value_by_event_report, sql.IMPLIED_VALUE_BY_EVENT_SQL),
    (pr.sentiment_vs_price_by_event_report, sql.SENTIMENT_VS_PRICE_BY_EVENT_SQL),
    (pr.sentiment_vs_latest_price_report, sql.SENTIMENT_VS_LATEST_PRICE_SQL),
    (pr.sentiment_price_lead_lag_report, sql.SENTIMENT_PRICE_LEAD_LAG_SQL),
    (pr.subreddit_lead_lag_report, sql.SUBREDDIT_LEAD_LAG_SQL),
    (pr.keyword_sentiment_vs_price_report, sql.KEYWORD_SENTIMENT_VS_PRICE_SQL),
    (pr.contract_hourly_bars_report, sql.CONTRACT_HOURLY_BARS_SQL),
    (pr.contract_spread_anomalies_report, sql.CONTRACT_SPREAD_ANOMALIES_SQL),
    (pr.price_gaps_report, sql.PRICE_GAPS_SQL),
    (pr.daily_sentiment_price_report, sql.DAILY_SENTIMENT_PRICE_SQL),
    (pr.market_coverage_report, sql.MARKET_COVERAGE_SQL),
    (pr.sentiment_price_divergence_report, sql.SENTIMENT_PRICE_DIVERGENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, query):
    root = data_root(scale)
    assert_same_rows(job(spark, root), query, root, rel_tol=1e-6)


SAMPLES_SQL = f"""
WITH iv AS ({sql.IMPLIED_VALUE_BY_EVENT_SQL}),
staged AS ({sql.STAGED_POSTS_SQL}),
s AS (SELECT date_trunc('hour', post_timestamp) AS h, avg(sentiment_score) AS s, count(*) AS n
      FROM staged WHERE market_id = 'RCUT-27DEC31' AND post_timestamp IS NOT NULL GROUP BY 1),
p AS (SELECT price_hour AS h, implied_value AS p FROM iv WHERE event_ticker = 'RCUT-27DEC31')
SELECT s.s, ln(1 + s.n), nxt.p - cur.p
FROM s JOIN p cur ON cur.h = s.h JOIN p nxt ON nxt.h = s.h + INTERVAL 1 HOUR
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regression_matches_least_squares(spark, scale):
    root = data_root(scale)
    _, samples = duckdb_rows(SAMPLES_SQL, root)
    got = pr.sentiment_price_regression_report(spark, root).collect()
    assert len(got) == 1
    row = got[0]
    assert row.n_samples == len(samples)
    x = np.array([[1.0, a, b] for a, b, _ in samples])
    y = np.array([c for _, _, c in samples])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ coef
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for got_value, want in zip([row.intercept, row.coef_sentiment, row.coef_log_posts, row.r2],
                               [coef[0], coef[1], coef[2], r2]):
        assert math.isclose(got_value, want, rel_tol=1e-6, abs_tol=1e-9)


def test_divergence_needs_both_hours_and_real_moves(spark):
    import datetime

    # Made-up event hours: E1 has four consecutive hours and a gap, E2 has
    # prices only.
    t = [datetime.datetime(2024, 3, 1, h) for h in range(8)]
    market_hours = spark.createDataFrame(
        [("E1", t[0], 0.10, 3), ("E1", t[1], 0.30, 2), ("E1", t[2], 0.10, 1),
         ("E1", t[3], 0.10 + 1e-12, 4), ("E1", t[4], None, 1), ("E1", t[6], 0.5, 2)],
        "market_id string, window_hour timestamp_ntz, avg_sentiment_score double, "
        "post_count long")
    implied = spark.createDataFrame(
        [("E1", t[0], 2.0), ("E1", t[1], 1.5), ("E1", t[2], 1.0), ("E1", t[3], 2.0),
         ("E1", t[4], 3.0), ("E1", t[5], 3.0), ("E1", t[6], 1.0), ("E2", t[0], 1.0),
         ("E2", t[1], 2.0)],
        "event_ticker string, price_hour timestamp_ntz, implied_value double")
    got = {r.window_hour: (r.post_count, r.diverging)
           for r in pr.sentiment_price_divergence(market_hours, implied).collect()}
    # Hour 1: sentiment up, price down.  Hour 2: both down.  Hour 3: sentiment
    # flat within noise.  Hour 4: no sentiment.  Hours 5 and 6 lack a
    # previous hour of posts.
    assert got == {t[1]: (2, True), t[2]: (1, False), t[3]: (4, False), t[4]: (1, False)}
