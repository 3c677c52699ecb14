"""Reference SQL for the price reports, in DuckDB's dialect."""

from moodtick.plans.marts import FLAGSHIP_EVENT
from moodtick.plans.marts_sql import DAILY_SUMMARY_SQL, HOURLY_SENTIMENT_SQL, STAGED_POSTS_SQL
from moodtick.plans.post_analytics_sql import MARKET_HOURS_SQL

PRICE_HOUR = "date_trunc('hour', make_timestamp(CAST(round(\"timestamp\") AS BIGINT) * 1000000))"

IMPLIED_VALUE_BY_EVENT_SQL = f"""
WITH q AS (
    SELECT market_id, yes_bid, "timestamp",
           regexp_replace(market_id, '-T[0-9]+$', '') AS event_ticker,
           CAST(regexp_extract(market_id, '-T([0-9]+)$', 1) AS BIGINT) AS outcome,
           {PRICE_HOUR} AS price_hour
    FROM raw_prices
    WHERE regexp_matches(market_id, '-T[0-9]+$') AND yes_bid IS NOT NULL
      AND "timestamp" IS NOT NULL
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY market_id, price_hour
                                     ORDER BY "timestamp" DESC, yes_bid DESC) AS r
        FROM q) WHERE r = 1
)
SELECT event_ticker, price_hour, count(*) AS contracts_quoted, sum(yes_bid) AS bid_sum,
       sum(yes_bid * outcome) AS implied_value,
       sum(yes_bid * outcome) / nullif(sum(yes_bid), 0) AS implied_normalized
FROM kept GROUP BY 1, 2
"""

SENTIMENT_VS_PRICE_BY_EVENT_SQL = f"""
WITH hourly AS ({HOURLY_SENTIMENT_SQL}), iv AS ({IMPLIED_VALUE_BY_EVENT_SQL})
SELECT h.market_id, h.subreddit, h.window_hour, h.avg_sentiment_score, h.post_count,
       h.weighted_sentiment, i.contracts_quoted, i.implied_value, i.implied_normalized
FROM hourly h LEFT JOIN iv i ON h.market_id = i.event_ticker AND h.window_hour = i.price_hour
"""

SENTIMENT_VS_LATEST_PRICE_SQL = f"""
WITH hourly AS ({HOURLY_SENTIMENT_SQL}), iv AS ({IMPLIED_VALUE_BY_EVENT_SQL})
SELECT h.market_id, h.subreddit, h.window_hour, h.post_count, h.avg_sentiment_score,
       i.price_hour, i.implied_value, i.implied_normalized,
       CAST(date_diff('hour', i.price_hour, h.window_hour) AS BIGINT) AS price_age_hours
FROM (SELECT * FROM hourly WHERE market_id IS NOT NULL AND window_hour IS NOT NULL) h
ASOF LEFT JOIN iv i ON h.market_id = i.event_ticker AND h.window_hour >= i.price_hour
"""

SENTIMENT_PRICE_LEAD_LAG_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
iv AS ({IMPLIED_VALUE_BY_EVENT_SQL}),
s AS (SELECT date_trunc('hour', post_timestamp) AS h, avg(sentiment_score) AS s
      FROM staged WHERE market_id = '{FLAGSHIP_EVENT}' AND post_timestamp IS NOT NULL
      GROUP BY 1),
p AS (SELECT price_hour AS h, implied_value AS p FROM iv WHERE event_ticker = '{FLAGSHIP_EVENT}'),
d AS (SELECT a.h, a.p - b.p AS d FROM p a JOIN p b ON b.h = a.h - INTERVAL 1 HOUR),
lags AS (SELECT CAST(range AS INTEGER) AS lag_hours FROM range(-24, 25)),
pairs AS (
    SELECT l.lag_hours, s.s, d.d
    FROM lags l, s JOIN d ON true
    WHERE d.h = s.h + to_hours(CAST(l.lag_hours AS BIGINT))
)
SELECT l.lag_hours, count(pairs.s) AS n_pairs,
       CASE WHEN count(pairs.s) >= 3 AND var_samp(pairs.s) > 0 AND var_samp(pairs.d) > 0
            THEN corr(pairs.s, pairs.d) END AS correlation
FROM lags l LEFT JOIN pairs ON l.lag_hours = pairs.lag_hours
GROUP BY l.lag_hours
"""

SUBREDDIT_LEAD_LAG_SQL = f"""
WITH hourly AS ({HOURLY_SENTIMENT_SQL}),
iv AS ({IMPLIED_VALUE_BY_EVENT_SQL}),
s AS (SELECT market_id, subreddit, window_hour AS h, avg_sentiment_score AS s FROM hourly
      WHERE market_id IS NOT NULL AND window_hour IS NOT NULL AND avg_sentiment_score IS NOT NULL),
d AS (SELECT a.event_ticker, a.price_hour AS h, a.implied_value - b.implied_value AS d
      FROM iv a JOIN iv b ON a.event_ticker = b.event_ticker
                         AND b.price_hour = a.price_hour - INTERVAL 1 HOUR),
lags AS (SELECT CAST(range AS INTEGER) AS lag_hours FROM range(-24, 25))
SELECT s.market_id, s.subreddit, l.lag_hours, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND var_samp(s.s) > 0 AND var_samp(d.d) > 0
            THEN corr(s.s, d.d) END AS correlation
FROM s JOIN lags l ON true
JOIN d ON d.event_ticker = s.market_id AND d.h = s.h + to_hours(CAST(l.lag_hours AS BIGINT))
GROUP BY 1, 2, 3
"""

KEYWORD_SENTIMENT_VS_PRICE_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
iv AS ({IMPLIED_VALUE_BY_EVENT_SQL}),
kw AS (SELECT DISTINCT market_id, unnest(keywords) AS keyword
       FROM watchlist WHERE market_id IS NOT NULL),
hourly AS (
    SELECT s.market_id, kw.keyword, date_trunc('hour', s.post_timestamp) AS window_hour,
           count(*) AS post_count, avg(s.sentiment_score) AS avg_sentiment_score
    FROM staged s JOIN kw ON s.market_id = kw.market_id
    WHERE s.post_timestamp IS NOT NULL
      AND strpos(' ' || lower(s.text) || ' ', ' ' || kw.keyword || ' ') > 0
    GROUP BY 1, 2, 3)
SELECT h.market_id, h.keyword, h.window_hour, h.post_count, h.avg_sentiment_score,
       i.implied_value, i.implied_normalized
FROM hourly h LEFT JOIN iv i ON h.market_id = i.event_ticker AND h.window_hour = i.price_hour
"""

CONTRACT_HOURLY_BARS_SQL = f"""
SELECT market_id, {PRICE_HOUR} AS price_hour, count(*) AS quotes,
       first(yes_bid ORDER BY "timestamp" ASC, yes_bid ASC) AS open_bid,
       max(yes_bid) AS high_bid, min(yes_bid) AS low_bid,
       first(yes_bid ORDER BY "timestamp" DESC, yes_bid DESC) AS close_bid,
       avg(yes_ask - yes_bid) AS avg_spread,
       first(volume ORDER BY "timestamp" DESC, yes_bid DESC, volume DESC NULLS LAST)
           AS close_volume
FROM raw_prices WHERE "timestamp" IS NOT NULL AND yes_bid IS NOT NULL
GROUP BY 1, 2
"""

CONTRACT_SPREAD_ANOMALIES_SQL = f"""
WITH bars AS ({CONTRACT_HOURLY_BARS_SQL}),
stats AS (SELECT market_id, avg(avg_spread) AS mean_spread,
                 stddev_samp(avg_spread) AS stddev_spread
          FROM bars WHERE market_id IS NOT NULL GROUP BY market_id)
SELECT b.market_id, b.price_hour, b.quotes, b.avg_spread, s.mean_spread, s.stddev_spread,
       (b.avg_spread - s.mean_spread) / nullif(s.stddev_spread, 0) AS z_score
FROM bars b JOIN stats s ON b.market_id = s.market_id
WHERE (b.avg_spread - s.mean_spread) / nullif(s.stddev_spread, 0) > 2.0
"""

PRICE_GAPS_SQL = f"""
WITH tr AS (SELECT DISTINCT ticker, event_ticker FROM tracked_contracts),
quoted AS (
    SELECT DISTINCT tr.event_ticker, {PRICE_HOUR} AS price_hour, tr.ticker
    FROM raw_prices p JOIN tr ON p.market_id = tr.ticker WHERE p."timestamp" IS NOT NULL
),
hours AS (SELECT DISTINCT event_ticker, price_hour FROM quoted)
SELECT h.event_ticker, h.price_hour, tr.ticker AS missing_ticker
FROM hours h JOIN tr ON tr.event_ticker = h.event_ticker
WHERE NOT EXISTS (SELECT 1 FROM quoted q WHERE q.event_ticker = h.event_ticker
                  AND q.price_hour = h.price_hour AND q.ticker = tr.ticker)
"""

DAILY_SENTIMENT_PRICE_SQL = f"""
WITH daily AS ({DAILY_SUMMARY_SQL}),
iv AS ({IMPLIED_VALUE_BY_EVENT_SQL}),
per_day AS (
    SELECT event_ticker, CAST(price_hour AS DATE) AS d, count(*) AS priced_hours,
           arg_min(implied_value, price_hour) AS open_implied_value,
           arg_max(implied_value, price_hour) AS close_implied_value
    FROM iv GROUP BY 1, 2
)
SELECT daily.market_id, daily.summary_date, daily.total_posts, daily.daily_avg_sentiment,
       coalesce(per_day.priced_hours, 0) AS priced_hours,
       per_day.open_implied_value, per_day.close_implied_value
FROM daily LEFT JOIN per_day
  ON per_day.event_ticker = daily.market_id AND per_day.d = CAST(daily.summary_date AS DATE)
WHERE daily.market_id IS NOT NULL AND daily.summary_date IS NOT NULL
"""

MARKET_COVERAGE_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
posts AS (SELECT market_id, count(*) AS staged_count,
                 count(DISTINCT CAST(post_timestamp AS DATE)) AS post_days,
                 count(DISTINCT subreddit) AS subreddits_seen
          FROM staged GROUP BY 1),
contracts AS (SELECT event_ticker, count(*) AS contract_count FROM tracked_contracts GROUP BY 1),
quotes AS (SELECT t.event_ticker, count(*) AS price_rows, min(r."timestamp") AS first_price,
                  max(r."timestamp") AS last_price
           FROM raw_prices r JOIN tracked_contracts t ON r.market_id = t.ticker GROUP BY 1)
SELECT w.market_id, w.priority, CAST(len(w.subreddits) AS INTEGER) AS watched_subreddits,
       CAST(len(w.keywords) AS INTEGER) AS keyword_count,
       coalesce(posts.staged_count, 0) AS staged_count,
       coalesce(posts.post_days, 0) AS post_days,
       coalesce(posts.subreddits_seen, 0) AS subreddits_seen,
       coalesce(contracts.contract_count, 0) AS contract_count,
       coalesce(quotes.price_rows, 0) AS price_rows, quotes.first_price, quotes.last_price
FROM watchlist w
LEFT JOIN posts ON posts.market_id = w.market_id
LEFT JOIN contracts ON contracts.event_ticker = w.market_id
LEFT JOIN quotes ON quotes.event_ticker = w.market_id
"""

SENTIMENT_PRICE_DIVERGENCE_SQL = f"""
WITH mh AS ({MARKET_HOURS_SQL}), iv AS ({IMPLIED_VALUE_BY_EVENT_SQL}),
s AS (SELECT a.market_id, a.window_hour, a.post_count,
             a.avg_sentiment_score - b.avg_sentiment_score AS sentiment_change
      FROM mh a JOIN mh b ON a.market_id = b.market_id
                         AND b.window_hour = a.window_hour - INTERVAL 1 HOUR),
p AS (SELECT a.event_ticker, a.price_hour, a.implied_value - b.implied_value AS implied_value_change
      FROM iv a JOIN iv b ON a.event_ticker = b.event_ticker
                         AND b.price_hour = a.price_hour - INTERVAL 1 HOUR)
SELECT s.market_id, s.window_hour, s.post_count, s.sentiment_change, p.implied_value_change,
       coalesce(CASE WHEN abs(s.sentiment_change) > 1e-9 THEN sign(s.sentiment_change) ELSE 0 END
                * CASE WHEN abs(p.implied_value_change) > 1e-9 THEN sign(p.implied_value_change)
                       ELSE 0 END < 0, false) AS diverging
FROM s JOIN p ON s.market_id = p.event_ticker AND s.window_hour = p.price_hour
"""
