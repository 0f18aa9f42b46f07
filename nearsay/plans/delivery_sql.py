"""DuckDB reference queries for :mod:`nearsay.plans.delivery`."""

from nearsay.plans.common_sql import FOLLOWERS, MATCHES, REGISTRATIONS

_ROUTED = f"""{MATCHES}, {FOLLOWERS},
routed AS (
    SELECT subscriber, query_id, id, created_at FROM matches JOIN choices USING (query_id)
    WHERE action = 'subscribe' AND sent_at <= created_at AND (next_at IS NULL OR created_at < next_at)
)"""

HOURLY_BUNDLES = f"""
WITH {MATCHES}
SELECT query_id, time_bucket(INTERVAL 1 HOUR, created_at) AS batch_start,
    list(id ORDER BY id) AS post_ids, count(*) AS posts
FROM matches GROUP BY ALL
"""

HOURLY_PREVIEW = f"""
WITH {MATCHES}, {REGISTRATIONS},
seen AS (
    SELECT 'matched' AS activity, time_bucket(INTERVAL 1 HOUR, created_at) AS batch_start, query_id
    FROM matches
    UNION SELECT 'registered', time_bucket(INTERVAL 1 HOUR, sent_at), query_id FROM registrations
)
SELECT activity, batch_start,
    row_number() OVER (PARTITION BY activity, batch_start ORDER BY query_id)::INT AS entry_no, query_id
FROM seen QUALIFY entry_no <= 10
"""

SUBSCRIPTION_PERIODS = """
WITH turns AS (
    SELECT *, action = 'subscribe' AS opens FROM subscription_events
    WHERE subscriber IS NOT NULL AND query_id IS NOT NULL
    QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY subscriber, query_id ORDER BY sent_at, seq)
)
SELECT subscriber, query_id, (sum(opens::INT) OVER in_order)::INT AS period_no,
    sent_at AS started_at, lead(sent_at) OVER in_order AS ended_at
FROM turns WINDOW in_order AS (PARTITION BY subscriber, query_id ORDER BY sent_at, seq) QUALIFY opens
"""

ROUTED_POSTS = f"WITH {_ROUTED} SELECT * FROM routed"

UNHEARD_MATCHES = f"""
WITH {_ROUTED}
SELECT query_id, count(DISTINCT id) AS matched_posts,
    count(id) FILTER (subscriber IS NULL) AS unheard_posts, count(subscriber) AS deliveries
FROM standing_queries LEFT JOIN matches USING (query_id) LEFT JOIN routed USING (query_id, id)
GROUP BY query_id
"""

DAILY_DIGESTS = f"""
WITH {MATCHES}, {FOLLOWERS},
received AS (
    SELECT subscriber, (created_at AT TIME ZONE 'UTC')::DATE AS post_date, query_id, id,
        count(*) OVER (PARTITION BY subscriber, post_date, query_id) AS from_query
    FROM matches JOIN followers USING (query_id)
)
SELECT subscriber, post_date, count(*) AS deliveries, count(DISTINCT id) AS posts,
    count(DISTINCT query_id) AS queries, first(query_id ORDER BY from_query DESC, query_id) AS top_query
FROM received GROUP BY subscriber, post_date
"""
