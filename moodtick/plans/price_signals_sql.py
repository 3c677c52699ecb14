"""Reference SQL for the price signal reports, in DuckDB's dialect."""

from moodtick.plans.post_analytics_sql import MARKET_HOURS_SQL, TRAILING_ANOMALY_FLAGS_SQL
from moodtick.plans.price_reports_sql import IMPLIED_VALUE_BY_EVENT_SQL

PRICE_AROUND_ANOMALIES_SQL = f"""
WITH flags AS ({TRAILING_ANOMALY_FLAGS_SQL}), iv AS ({IMPLIED_VALUE_BY_EVENT_SQL}),
offsets AS (SELECT CAST(range AS INTEGER) AS k FROM range(-24, 25)),
changes AS (
    SELECT a.event_ticker, a.price_hour, k, b.implied_value - a.implied_value AS change
    FROM iv a JOIN offsets ON true
    JOIN iv b ON b.event_ticker = a.event_ticker
             AND b.price_hour = a.price_hour + to_hours(CAST(k AS BIGINT))),
usual AS (SELECT k, avg(change) AS usual_change FROM changes GROUP BY k),
signals AS (
    SELECT CASE WHEN f.avg_sentiment_score > f.mean_sentiment THEN 'positive' ELSE 'negative' END AS direction,
           c.k, c.change
    FROM flags f JOIN changes c ON c.event_ticker = f.market_id AND c.price_hour = f.window_hour)
SELECT d.direction, o.k AS offset_hours, count(s.change) AS signals, avg(s.change) AS mean_change,
       stddev_samp(s.change) AS stddev_change, any_value(u.usual_change) AS usual_change
FROM (VALUES ('positive'), ('negative')) d(direction) JOIN offsets o ON true
LEFT JOIN signals s ON s.direction = d.direction AND s.k = o.k
LEFT JOIN usual u ON u.k = o.k
GROUP BY 1, 2
"""

SENTIMENT_FORECAST_TEST_SQL = f"""
WITH mh AS ({MARKET_HOURS_SQL}), iv AS ({IMPLIED_VALUE_BY_EVENT_SQL}),
samples AS (
    SELECT mh.market_id, mh.window_hour AS h, CAST(mh.window_hour AS DATE) AS d,
           mh.avg_sentiment_score AS s, nxt.implied_value - cur.implied_value AS y
    FROM mh JOIN iv cur ON cur.event_ticker = mh.market_id AND cur.price_hour = mh.window_hour
    JOIN iv nxt ON nxt.event_ticker = mh.market_id AND nxt.price_hour = mh.window_hour + INTERVAL 1 HOUR
    WHERE mh.avg_sentiment_score IS NOT NULL),
forecasts AS (
    SELECT a.market_id, a.h, a.y, avg(b.y) AS by_mean,
           regr_intercept(b.y, b.s) + regr_slope(b.y, b.s) * a.s AS by_line
    FROM samples a JOIN samples b ON b.market_id = a.market_id AND b.d < a.d
    GROUP BY a.market_id, a.h, a.y, a.s HAVING count(*) >= 3 AND min(b.s) < max(b.s))
SELECT market_id, count(*) AS forecasts, avg((y - by_mean) ** 2) AS mse_mean,
       avg((y - by_line) ** 2) AS mse_sentiment
FROM forecasts GROUP BY market_id
"""
