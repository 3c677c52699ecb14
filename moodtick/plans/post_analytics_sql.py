"""Reference SQL for the post analytics, in DuckDB's dialect.

Written in the most direct form (self range joins instead of window frames,
exact ranks instead of sketches) so they check the Spark jobs of
``moodtick.plans.post_analytics`` rather than restate them.
"""

from moodtick.plans.marts_sql import HOURLY_SENTIMENT_SQL, STAGED_POSTS_SQL

# The Unicode White_Space property, listed out: tab to carriage return, space,
# next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
    r"\x{205F}\x{3000}]"
)

MARKET_HOURS_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL})
SELECT market_id, date_trunc('hour', post_timestamp) AS window_hour, count(*) AS post_count,
       avg(sentiment_score) AS avg_sentiment_score
FROM staged
WHERE market_id IS NOT NULL AND post_timestamp IS NOT NULL
GROUP BY 1, 2
"""

KEYWORD_DAILY_COUNTS_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
kw AS (SELECT DISTINCT market_id, unnest(keywords) AS keyword
       FROM watchlist WHERE market_id IS NOT NULL)
SELECT s.market_id, kw.keyword, CAST(s.post_timestamp AS DATE) AS post_date,
       count(*) AS post_count, avg(s.sentiment_score) AS avg_sentiment_score
FROM staged s JOIN kw ON s.market_id = kw.market_id
WHERE s.post_timestamp IS NOT NULL
  AND strpos(' ' || lower(s.text) || ' ', ' ' || kw.keyword || ' ') > 0
GROUP BY 1, 2, 3
"""

WATCHLIST_KEYWORD_PRUNING_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
kw AS (SELECT DISTINCT market_id, unnest(keywords) AS keyword
       FROM watchlist WHERE market_id IS NOT NULL),
hits AS (SELECT s.post_id, s.market_id, s.text, kw.keyword
         FROM staged s JOIN kw ON s.market_id = kw.market_id
         WHERE strpos(' ' || lower(s.text) || ' ', ' ' || kw.keyword || ' ') > 0),
per_post AS (SELECT hits.*, count(*) OVER (PARTITION BY market_id, post_id, text) AS n FROM hits)
SELECT kw.market_id, kw.keyword, count(p.keyword) AS matched_posts,
       count(CASE WHEN p.n = 1 THEN 1 END) AS sole_matches,
       count(CASE WHEN p.n = 1 THEN 1 END) = 0 AS redundant
FROM kw LEFT JOIN per_post p ON p.market_id = kw.market_id AND p.keyword = kw.keyword
WHERE kw.keyword IS NOT NULL
GROUP BY 1, 2
"""

SCORE_HISTOGRAM_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
guess AS (SELECT market_id, sentiment_score AS s,
                 CAST(floor(sentiment_score * 10) AS INTEGER) AS g
          FROM staged WHERE market_id IS NOT NULL),
binned AS (SELECT market_id,
                  CASE WHEN s = 1.0 THEN 9
                       WHEN s < g / 10 THEN g - 1
                       WHEN s >= (g + 1) / 10 THEN g + 1
                       ELSE g END AS bin
           FROM guess),
counted AS (SELECT market_id, bin, count(*) AS post_count FROM binned GROUP BY 1, 2)
SELECT market_id, bin, bin / 10 AS lower_bound, post_count,
       post_count / sum(post_count) OVER (PARTITION BY market_id) AS share
FROM counted
"""

ROLLING_24H_SENTIMENT_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
hours AS (SELECT DISTINCT market_id, date_trunc('hour', post_timestamp) AS window_hour
          FROM staged WHERE market_id IS NOT NULL AND post_timestamp IS NOT NULL)
SELECT h.market_id, h.window_hour, count(*) AS posts_24h,
       avg(s.sentiment_score) AS avg_sentiment_24h,
       count_if(s.sentiment = 'positive') / count(*) AS positive_share_24h
FROM hours h JOIN staged s
  ON s.market_id = h.market_id
 AND s.post_timestamp >= h.window_hour - INTERVAL 23 HOUR
 AND s.post_timestamp < h.window_hour + INTERVAL 1 HOUR
GROUP BY 1, 2
"""

TRAILING_ANOMALY_FLAGS_SQL = f"""
WITH mh AS ({MARKET_HOURS_SQL}),
scored AS (
    SELECT a.market_id, a.window_hour, a.avg_sentiment_score, a.post_count,
           count(b.window_hour) AS baseline_hours,
           avg(b.avg_sentiment_score) AS mean_sentiment,
           stddev_samp(b.avg_sentiment_score) AS stddev_sentiment
    FROM mh a LEFT JOIN mh b
      ON a.market_id = b.market_id
     AND b.window_hour >= a.window_hour - INTERVAL 168 HOUR
     AND b.window_hour < a.window_hour
    GROUP BY 1, 2, 3, 4
)
SELECT *, abs(avg_sentiment_score - mean_sentiment) / nullif(stddev_sentiment, 0) AS z_score
FROM scored
WHERE abs(avg_sentiment_score - mean_sentiment) / nullif(stddev_sentiment, 0) > 2.0
"""

VOLUME_ANOMALY_FLAGS_SQL = f"""
WITH mh AS ({MARKET_HOURS_SQL}),
stats AS (SELECT market_id, avg(post_count) AS mean_count,
                 stddev_samp(post_count) AS stddev_count
          FROM mh GROUP BY market_id)
SELECT m.market_id, m.window_hour, m.post_count, s.mean_count, s.stddev_count,
       (m.post_count - s.mean_count) / nullif(s.stddev_count, 0) AS z_score
FROM mh m JOIN stats s ON m.market_id = s.market_id
WHERE (m.post_count - s.mean_count) / nullif(s.stddev_count, 0) > 2.0
"""

HOURLY_SENTIMENT_CHANGE_SQL = f"""
WITH mh AS ({MARKET_HOURS_SQL})
SELECT market_id, window_hour, post_count, avg_sentiment_score,
       lag(window_hour) OVER w AS prev_window_hour,
       CAST(date_diff('hour', lag(window_hour) OVER w, window_hour) AS BIGINT) AS gap_hours,
       avg_sentiment_score - lag(avg_sentiment_score) OVER w AS sentiment_change
FROM mh
WINDOW w AS (PARTITION BY market_id ORDER BY window_hour)
"""

SUBREDDIT_DIVERGENCE_SQL = f"""
WITH hourly AS ({HOURLY_SENTIMENT_SQL}),
rows AS (SELECT * FROM hourly WHERE market_id IS NOT NULL AND subreddit IS NOT NULL
                                 AND window_hour IS NOT NULL),
top AS (SELECT market_id, window_hour, subreddit AS top_subreddit FROM (
            SELECT market_id, window_hour, subreddit,
                   row_number() OVER (PARTITION BY market_id, window_hour
                                      ORDER BY avg_sentiment_score DESC, subreddit ASC) AS r
            FROM rows) WHERE r = 1)
SELECT r.market_id, r.window_hour, count(*) AS subreddits,
       min(r.avg_sentiment_score) AS min_sentiment, max(r.avg_sentiment_score) AS max_sentiment,
       max(r.avg_sentiment_score) - min(r.avg_sentiment_score) AS spread, t.top_subreddit
FROM rows r JOIN top t ON r.market_id = t.market_id AND r.window_hour = t.window_hour
GROUP BY r.market_id, r.window_hour, t.top_subreddit
HAVING count(*) >= 2
"""

SUBREDDIT_SHARE_DAILY_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
counted AS (
    SELECT market_id, CAST(post_timestamp AS DATE) AS post_date, subreddit,
           count(*) AS post_count, avg(sentiment_score) AS avg_sentiment_score
    FROM staged WHERE market_id IS NOT NULL AND post_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT market_id, post_date, subreddit, post_count,
       post_count / sum(post_count) OVER (PARTITION BY market_id, post_date) AS share,
       avg_sentiment_score
FROM counted
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL})
SELECT market_id, CAST(hour(post_timestamp) AS INTEGER) AS hour_of_day, count(*) AS post_count,
       avg(sentiment_score) AS avg_sentiment_score, avg(upvotes) AS avg_upvotes,
       avg(pipeline_latency_seconds) AS avg_latency_seconds
FROM staged WHERE market_id IS NOT NULL AND post_timestamp IS NOT NULL
GROUP BY 1, 2
"""

CROSSPOST_TEXTS_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
forms AS (
    SELECT trim(regexp_replace(lower(text), '{WHITE_SPACE_CLASS}+', ' ', 'g'), ' ')
               AS normalized_text,
           post_id, market_id, subreddit, post_timestamp
    FROM staged
)
SELECT normalized_text, count(DISTINCT post_id) AS posts, count(DISTINCT market_id) AS markets,
       count(DISTINCT subreddit) AS subreddits, min(post_timestamp) AS first_post_timestamp
FROM forms WHERE normalized_text <> ''
GROUP BY normalized_text HAVING count(DISTINCT post_id) >= 2
"""

ALL_MARKETS_SENTIMENT_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
searches AS (SELECT market_id, keywords, unnest(subreddits) AS subreddit FROM watchlist),
routes AS (SELECT market_id, subreddit, unnest(keywords) AS keyword FROM searches),
about AS (
    SELECT DISTINCT r.market_id AS watcher, s.post_id, s.market_id, s.subreddit, s.post_timestamp,
           s.sentiment_score
    FROM staged s JOIN routes r ON r.subreddit = s.subreddit
     AND strpos(' ' || lower(s.text) || ' ', ' ' || r.keyword || ' ') > 0)
SELECT watcher AS market_id, subreddit, date_trunc('hour', post_timestamp) AS window_hour,
       count(*) AS post_count, avg(sentiment_score) AS avg_sentiment_score,
       count(*) FILTER (market_id IS DISTINCT FROM watcher) AS missed_posts
FROM about GROUP BY 1, 2, 3
"""

RELEVANCE_RULE_DIFF_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
kw AS (SELECT DISTINCT market_id, unnest(keywords) AS keyword FROM watchlist),
judged AS (
    SELECT s.post_id, s.market_id,
           coalesce(bool_or(strpos(' ' || lower(s.text) || ' ', ' ' || kw.keyword || ' ') > 0),
                    false) AS space_rule,
           coalesce(bool_or(regexp_matches(
               lower(s.text),
               '(^|[^\\p{{L}}\\p{{N}}_])' || regexp_escape(kw.keyword) || '($|[^\\p{{L}}\\p{{N}}_])')),
               false) AS word_rule
    FROM staged s LEFT JOIN kw ON s.market_id = kw.market_id
    WHERE s.market_id IS NOT NULL
    GROUP BY s.post_id, s.market_id
)
SELECT post_id, market_id, space_rule, word_rule FROM judged WHERE space_rule <> word_rule
"""

ENGAGEMENT_LEADERS_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL})
SELECT market_id, post_date, rank, post_id, subreddit, upvotes, sentiment_score FROM (
    SELECT *, CAST(post_timestamp AS DATE) AS post_date,
           CAST(row_number() OVER (PARTITION BY market_id, CAST(post_timestamp AS DATE)
                                   ORDER BY upvotes DESC, post_id ASC) AS INTEGER) AS rank
    FROM staged
    WHERE market_id IS NOT NULL AND post_timestamp IS NOT NULL AND upvotes IS NOT NULL
) WHERE rank <= 10
"""

UPVOTE_GROWTH_SQL = """
WITH valid AS (
    SELECT * FROM raw_posts
    WHERE post_id IS NOT NULL AND text IS NOT NULL
      AND sentiment IN ('positive', 'negative', 'neutral')
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY post_id
        ORDER BY ingested_at ASC NULLS LAST, market_id ASC NULLS LAST, subreddit ASC NULLS LAST,
                 text ASC NULLS LAST, upvotes ASC NULLS LAST, "timestamp" ASC NULLS LAST,
                 sentiment ASC NULLS LAST, sentiment_score ASC NULLS LAST) AS rn
    FROM valid
),
latest AS (
    SELECT post_id, upvotes AS last_upvotes FROM (
        SELECT post_id, upvotes, row_number() OVER (
            PARTITION BY post_id ORDER BY ingested_at DESC, upvotes DESC NULLS LAST) AS r
        FROM valid WHERE ingested_at IS NOT NULL) WHERE r = 1
),
grouped AS (
    SELECT post_id, count(*) AS copies, max(CASE WHEN rn = 1 THEN upvotes END) AS first_upvotes,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
           count(DISTINCT market_id) AS markets
    FROM ranked GROUP BY post_id HAVING count(*) >= 2
)
SELECT g.post_id, g.copies, g.first_upvotes, l.last_upvotes,
       l.last_upvotes - g.first_upvotes AS upvote_growth, g.first_ingested_at,
       g.last_ingested_at, g.markets
FROM grouped g LEFT JOIN latest l ON g.post_id = l.post_id
"""

TOP_TERMS_DAILY_SQL = f"""
WITH staged AS ({STAGED_POSTS_SQL}),
terms AS (
    SELECT market_id, CAST(post_timestamp AS DATE) AS post_date,
           unnest(list_distinct(list_filter(
               regexp_extract_all(lower(text), '[a-z]+(?:''[a-z]+)?'), lambda t: length(t) >= 4)))
               AS term
    FROM staged WHERE market_id IS NOT NULL AND post_timestamp IS NOT NULL
),
counted AS (SELECT market_id, post_date, term, count(*) AS posts FROM terms GROUP BY 1, 2, 3)
SELECT market_id, post_date, rank, term, posts FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY market_id, post_date
                                      ORDER BY posts DESC, term ASC) AS INTEGER) AS rank
    FROM counted
) WHERE rank <= 10
"""


def _exact_quantiles_sql(value: str, keys: str, filters: str, names: list[tuple[str, float]],
                         value_type: str) -> str:
    picks = ",\n       ".join(
        f"CAST(max(CASE WHEN r = CAST(ceil({q} * n) AS BIGINT) THEN v END) AS {value_type}) "
        f"AS {name}" for name, q in names)
    return f"""
WITH staged AS ({STAGED_POSTS_SQL}),
ranked AS (
    SELECT {keys}, {value} AS v,
           row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS r,
           count(*) OVER (PARTITION BY {keys}) AS n
    FROM (SELECT *, CAST(post_timestamp AS DATE) AS post_date FROM staged WHERE {filters})
)
SELECT {keys}, max(n) AS posts,
       {picks}
FROM ranked GROUP BY {keys}
"""


INGEST_LATENCY_QUANTILES_SQL = _exact_quantiles_sql(
    "pipeline_latency_seconds", "subreddit, post_date",
    "subreddit IS NOT NULL AND post_timestamp IS NOT NULL "
    "AND pipeline_latency_seconds IS NOT NULL",
    [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)], "BIGINT")

SENTIMENT_QUANTILES_SQL = _exact_quantiles_sql(
    "sentiment_score", "market_id, post_date",
    "market_id IS NOT NULL AND post_timestamp IS NOT NULL",
    [("q25", 0.25), ("median", 0.5), ("q75", 0.75)], "DOUBLE")

APPROX_DISTINCT_POSTS_SQL = """
SELECT market_id, DATE '1970-01-01' + CAST(floor(ingested_at / 86400) AS INTEGER) AS ingest_date,
       count(*) AS raw_rows, count(DISTINCT post_id) AS approx_distinct_posts
FROM raw_posts GROUP BY 1, 2
"""
