"""Price signal reports against reference SQL and hand-worked hours."""

from __future__ import annotations

import datetime

import pytest

from moodtick.plans import price_signals as ps
from moodtick.plans import price_signals_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (ps.price_around_anomalies_report, sql.PRICE_AROUND_ANOMALIES_SQL),
    (ps.sentiment_forecast_test_report, sql.SENTIMENT_FORECAST_TEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, query):
    root = data_root(scale)
    assert_same_rows(job(spark, root), query, root, rel_tol=1e-6)


def test_changes_around_a_signal(spark):
    # Made-up prices: 1, 3 and 2 in consecutive hours, a mood swing in the middle one.
    t = [datetime.datetime(2024, 3, 1, h) for h in range(3)]
    implied = spark.createDataFrame([("E", t[0], 1.0), ("E", t[1], 3.0), ("E", t[2], 2.0)],
                                    "event_ticker string, price_hour timestamp_ntz, implied_value double")
    signals = spark.createDataFrame([("E", t[1], 0.9, 0.1), ("unpriced", t[1], 0.9, 0.1)],
                                    "market_id string, window_hour timestamp_ntz, "
                                    "avg_sentiment_score double, mean_sentiment double")
    rows = ps.price_around_anomalies(signals, implied).collect()
    got = {(r.direction, r.offset_hours): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 98
    assert got["positive", -1] == (1, -2.0, None, -0.5)
    assert got["positive", 1] == (1, -1.0, None, 0.5)
    assert got["negative", 1] == (0, None, None, 0.5)
    assert got["positive", 24] == (0, None, None, None)
