"""Reference SQL for the maintenance jobs, in DuckDB's dialect.

Each constant states what one job returns or writes, over the landed tables
registered as views under their own names.
"""

from moodtick.plans.marts_sql import HOURLY_SENTIMENT_SQL, STAGED_POSTS_SQL

# Ingest cutoff of the backtest snapshot: 2026-02-01 00:00 UTC.
CUTOFF = 1769904000

QUARANTINE_INVALID_POSTS_SQL = """
SELECT *,
       CASE WHEN post_id IS NULL THEN 'null_post_id'
            WHEN text IS NULL THEN 'null_text'
            ELSE 'bad_label' END AS reason
FROM raw_posts
WHERE post_id IS NULL OR text IS NULL
   OR sentiment IS NULL OR sentiment NOT IN ('positive', 'negative', 'neutral')
"""

QUARANTINE_BAD_PRICES_SQL = """
SELECT * FROM (
    SELECT p.*,
           CASE WHEN p.market_id NOT IN (SELECT ticker FROM tracked_contracts)
                     THEN 'untracked_ticker'
                WHEN yes_bid IS NULL OR yes_ask IS NULL OR volume IS NULL
                     OR "timestamp" IS NULL THEN 'missing_value'
                WHEN yes_bid < 0 OR yes_bid > 1 OR yes_ask < 0 OR yes_ask > 1
                     THEN 'out_of_range'
                WHEN yes_bid > yes_ask THEN 'crossed'
           END AS reason
    FROM raw_prices p
) WHERE reason IS NOT NULL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH dated AS (
    SELECT *, CAST(to_timestamp(floor(ingested_at / 86400) * 86400) AS DATE) AS ingest_date
    FROM raw_posts
)
SELECT ingest_date,
       count(*) AS raw_rows,
       count(*) - (SELECT count(*) FROM (
            SELECT DISTINCT post_id, market_id, subreddit, text, upvotes, "timestamp",
                   ingested_at, sentiment, sentiment_score
            FROM dated d2 WHERE d2.ingest_date IS NOT DISTINCT FROM d.ingest_date))
           AS duplicate_rows,
       count(post_id) - count(DISTINCT post_id) AS repeat_id_rows
FROM dated d
GROUP BY ingest_date
"""

COMPACT_RAW_POSTS_SQL = """
SELECT DISTINCT *,
       CAST(to_timestamp(floor(ingested_at / 86400) * 86400) AS DATE) AS ingest_date
FROM raw_posts
"""

HOURLY_SENTIMENT_AS_OF_SQL = HOURLY_SENTIMENT_SQL.replace(
    "FROM raw_posts",
    f"FROM (SELECT * FROM raw_posts WHERE ingested_at IS NOT NULL AND ingested_at <= {CUTOFF})")

LATE_DATA_REVISIONS_SQL = f"""
WITH b AS ({HOURLY_SENTIMENT_AS_OF_SQL}),
     a AS ({HOURLY_SENTIMENT_SQL})
SELECT CASE WHEN a.post_count IS NOT NULL THEN a.market_id ELSE b.market_id END AS market_id,
       CASE WHEN a.post_count IS NOT NULL THEN a.subreddit ELSE b.subreddit END AS subreddit,
       CASE WHEN a.post_count IS NOT NULL THEN a.window_hour ELSE b.window_hour END
           AS window_hour,
       coalesce(b.post_count, 0) AS posts_before,
       coalesce(a.post_count, 0) AS posts_after,
       b.avg_sentiment_score AS avg_before,
       a.avg_sentiment_score AS avg_after
FROM b FULL OUTER JOIN a
  ON b.market_id IS NOT DISTINCT FROM a.market_id
 AND b.subreddit IS NOT DISTINCT FROM a.subreddit
 AND b.window_hour IS NOT DISTINCT FROM a.window_hour
WHERE a.post_count IS NULL OR b.post_count IS NULL OR a.post_count <> b.post_count
   OR abs(a.avg_sentiment_score - b.avg_sentiment_score) > 1e-9
"""

# The upsert and the incremental refresh must both end equal to a full
# rebuild over every raw row.
UPSERT_STAGED_POSTS_SQL = STAGED_POSTS_SQL
INCREMENTAL_HOURLY_REFRESH_SQL = HOURLY_SENTIMENT_SQL
