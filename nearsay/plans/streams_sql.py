"""DuckDB reference queries for the results of :mod:`nearsay.plans.streams` after all input is processed."""

from nearsay.plans.common_sql import (
    ENGLISH_MESSAGES,
    FILE_PAIRS,
    FOLLOWERS,
    IN_REGION,
    MATCHES,
    PAYLOADS,
    POSTS,
    QUERY_TERMS,
    REGISTRATIONS,
    USABLE_PAIRS,
)

FORWARDED_PAYLOADS = f"""
WITH {PAYLOADS},
english AS (
    SELECT seq, payload, (body -> '$.coordinates.coordinates')::DOUBLE[] AS point,
        (body -> '$.place.bounding_box.coordinates')::DOUBLE[][][] AS rings
    FROM payloads WHERE id IS NOT NULL AND (body ->> '$.lang') = 'en'
)
SELECT seq, payload FROM english WHERE {IN_REGION}
"""

TOPIC_FLOW = """
SELECT topic_partition, time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start, count(*) AS records,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM status_messages GROUP BY ALL
"""

REGISTRATION_REQUESTS = """
SELECT seq, query_id || ':' || query_id AS payload FROM subscription_events
WHERE action = 'subscribe' AND query_id IS NOT NULL
"""

CURRENT_FOLLOWERS = f"WITH {FOLLOWERS} SELECT * FROM followers"

REGISTRY_WITH_MESSAGES = f"""
WITH {REGISTRATIONS}, {USABLE_PAIRS}
SELECT query_id, 1 AS term_no, body AS term FROM current_queries
UNION ALL
SELECT query_id, 1 + row_number() OVER (PARTITION BY query_id ORDER BY score, term)::INT, term
FROM current_queries JOIN usable USING (body)
UNION ALL
SELECT query_id, generate_subscripts(terms, 1)::INT, unnest(terms)
FROM standing_queries ANTI JOIN current_queries USING (query_id)
"""

DELIVERED_MESSAGES = f"""
WITH {ENGLISH_MESSAGES}, {QUERY_TERMS}
SELECT DISTINCT seq, query_id, id, text, username, hashtags
FROM english JOIN message_terms USING (seq, id) JOIN query_terms USING (term)
"""

PUBLISHED_TEXTS = f"SELECT query_id, text AS payload FROM ({DELIVERED_MESSAGES})"

SUBSCRIBER_FEEDS = f"""
WITH {MATCHES}, {FOLLOWERS}
SELECT subscriber,
    row_number() OVER (PARTITION BY subscriber ORDER BY created_at DESC, id DESC, query_id)::INT
        AS entry_no,
    query_id, id, text
FROM matches JOIN followers USING (query_id) JOIN posts USING (id, created_at) QUALIFY entry_no <= 100
"""

DELIVERIES_BY_EVENT_TIME = f"""
WITH {ENGLISH_MESSAGES}, {FOLLOWERS}, {USABLE_PAIRS},
messages AS (
    SELECT seq, sent_at, split_part(payload, ':', 1) AS query_id, split_part(payload, ':', 2) AS body
    FROM ({REGISTRATION_REQUESTS}) JOIN (SELECT seq, sent_at FROM subscription_events) USING (seq)
),
versions AS (
    SELECT query_id, body, sent_at AS valid_from,
        lead(sent_at) OVER (PARTITION BY query_id ORDER BY sent_at, seq) AS valid_to
    FROM messages WHERE query_id <> '' AND body <> ''
),
terms AS (
    SELECT *, body AS term FROM versions
    UNION ALL SELECT versions.*, term FROM versions JOIN usable USING (body)
),
matched AS (
    SELECT DISTINCT seq, id, arrived_at, query_id FROM message_terms JOIN terms USING (term)
    WHERE valid_from <= arrived_at AND (valid_to IS NULL OR arrived_at < valid_to)
)
SELECT matched.seq, query_id, subscriber, id FROM matched JOIN choices USING (query_id)
WHERE action = 'subscribe' AND sent_at <= arrived_at AND (next_at IS NULL OR arrived_at < next_at)
"""

DICTIONARY_LOADS = f"""
WITH {FILE_PAIRS}
SELECT word, synonym, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(*) AS line_count, score AS previous_score
FROM line_pairs LEFT JOIN synonym_pairs USING (word, synonym) GROUP BY ALL
"""

TERM_STATISTICS = f"""
WITH {POSTS}
SELECT term, count(*) AS posts, sum(occurrences)::BIGINT AS occurrences,
    min(created_at) AS first_seen, max(created_at) AS last_seen
FROM postings JOIN posts USING (id) GROUP BY term
"""

MATCH_RATES = f"""
WITH {MATCHES}
SELECT query_id, time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(earlier) AS window_start,
    count(*) AS posts, count(*) FILTER (NOT is_exact) AS synonym_only_posts
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM matches) GROUP BY ALL
"""

HOURLY_TRENDS = f"""
WITH {MATCHES},
counts AS (
    SELECT query_id, time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start, count(*) AS posts
    FROM matches GROUP BY ALL
),
compared AS (
    SELECT a.*, coalesce(b.posts, 0) AS previous_posts FROM counts a LEFT JOIN counts b
    ON a.query_id = b.query_id AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY posts - previous_posts DESC, query_id)::INT
        AS trend_no,
    query_id, posts, previous_posts
FROM compared WHERE posts > previous_posts QUALIFY trend_no <= 10
"""

MATCH_BURSTS = f"""
WITH {MATCHES},
gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order > 600000000 AS after_pause
    FROM matches WINDOW in_order AS (PARTITION BY query_id ORDER BY created_at, id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY query_id ORDER BY created_at, id) AS run_no
    FROM gaps
)
SELECT query_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS posts
FROM numbered GROUP BY query_id, run_no HAVING count(*) >= 5
"""
