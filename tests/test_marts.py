"""The reporting models against their reference SQL, on clean and odd data."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean, stdev

import pytest

from moodtick.plans import marts
from tests.conftest import data_root


def test_flagship_is_ordered_newest_first(spark):
    rows = marts.sentiment_vs_price_report(spark, data_root("odd")).collect()
    hours = [r.window_hour for r in rows]
    nulls = [h for h in hours if h is None]
    assert hours[:len(nulls)] == nulls
    rest = hours[len(nulls):]
    assert rest == sorted(rest, reverse=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_anomaly_flags_are_the_hours_far_from_their_market_mean(spark, scale):
    root, by_market = data_root(scale), defaultdict(list)
    for row in marts.hourly_sentiment_report(spark, root).collect():
        if row.market_id is not None:
            by_market[row.market_id].append(row)
    expected = Counter()
    for market, rows in by_market.items():
        scores = [r.avg_sentiment_score for r in rows]
        spread = stdev(scores) if len(scores) > 1 else 0
        expected.update((market, r.window_hour, round(r.avg_sentiment_score, 9)) for r in rows
                        if spread > 0 and abs(r.avg_sentiment_score - mean(scores)) / spread > 2)
    found = marts.anomaly_flags_report(spark, root).collect()
    assert Counter((r.market_id, r.window_hour, round(r.avg_sentiment_score, 9)) for r in found) == expected
