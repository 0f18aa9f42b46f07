"""DuckDB reference queries for :mod:`nearsay.plans.insight`, including exact values for its estimates."""

from nearsay.plans.common_sql import (
    FILE_PAIRS,
    IN_REGION,
    MATCHES,
    POSTS,
    QUERY_TERMS,
    REGISTRATIONS,
    STORED_BODIES,
    USABLE_PAIRS,
)

EXPANSION_GAIN = f"""
WITH {POSTS}, {REGISTRATIONS}, {USABLE_PAIRS},
terms AS (
    SELECT query_id, body, body AS term FROM current_queries
    UNION ALL SELECT query_id, body, term FROM current_queries JOIN usable USING (body)
)
SELECT query_id, body, count(id) FILTER (term = body) AS exact_posts,
    count(DISTINCT id) AS expanded_posts,
    (expanded_posts - exact_posts) / nullif(expanded_posts, 0) AS gained_share
FROM terms LEFT JOIN postings USING (term) GROUP BY query_id, body
"""

UNEXPANDED_SEARCHES = f"""
WITH {POSTS}, {REGISTRATIONS}, {USABLE_PAIRS}
SELECT body, count(*) AS queries,
    CASE WHEN body NOT IN (SELECT word FROM synonym_pairs) THEN 'not_listed'
        WHEN body NOT IN (SELECT body FROM usable) THEN 'only_superstrings'
        ELSE 'synonyms_unseen' END AS reason
FROM current_queries WHERE body NOT IN (SELECT body FROM usable JOIN postings USING (term))
GROUP BY body
"""

LOAD_IMPACT = f"""
WITH {POSTS}, {STORED_BODIES}, {USABLE_PAIRS}, {FILE_PAIRS},
gained AS (
    SELECT word AS body, synonym AS term FROM file_pairs WHERE NOT contains(synonym, word)
    EXCEPT SELECT body, term FROM usable
),
terms AS (
    SELECT query_id, body AS term, true AS is_old FROM bodies
    UNION ALL SELECT query_id, term, true FROM bodies JOIN usable USING (body)
    UNION ALL SELECT query_id, term, false FROM bodies JOIN gained USING (body)
)
SELECT query_id, count(DISTINCT term) FILTER (NOT is_old) AS added_terms,
    count(DISTINCT id) FILTER (is_old) AS posts_before, count(DISTINCT id) AS posts_after
FROM terms LEFT JOIN postings USING (term) GROUP BY query_id HAVING added_terms > 0
"""

SUPERSTRING_LOSS = f"""
WITH {POSTS},
terms AS (
    SELECT word, synonym AS term, synonym <> word AND contains(synonym, word) AS dropped
    FROM synonym_pairs
    UNION SELECT word, word, false FROM synonym_pairs
)
SELECT word, count(DISTINCT term) FILTER (dropped) AS dropped_synonyms,
    count(DISTINCT id) FILTER (NOT dropped) AS matched_posts,
    count(DISTINCT id) - matched_posts AS lost_posts
FROM terms LEFT JOIN postings USING (term) GROUP BY word HAVING dropped_synonyms > 0
"""

TERM_CONTRIBUTIONS = f"""
WITH {POSTS}, {QUERY_TERMS},
hits AS (
    SELECT query_id, term, id, count(*) OVER (PARTITION BY query_id, id) AS terms_hit
    FROM query_terms LEFT JOIN postings USING (term)
)
SELECT query_id, term, count(id) AS posts, count(id) FILTER (terms_hit = 1) AS sole_posts
FROM hits GROUP BY query_id, term
"""

EXACT_EXPANSION_VOLUME = f"""
WITH {POSTS}, {USABLE_PAIRS},
terms AS (SELECT word, word AS term FROM synonym_pairs UNION SELECT body, term FROM usable)
SELECT word, count(DISTINCT term)::INT AS term_count, count(DISTINCT id) AS posts
FROM terms LEFT JOIN postings USING (term) GROUP BY word
"""

EXACT_AUTHOR_REACH = f"""
WITH {MATCHES}
SELECT query_id, period, count(*) AS posts, count(DISTINCT user_id) AS authors FROM (
    SELECT query_id, user_id,
        unnest(['all', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d')]) AS period
    FROM matches JOIN posts USING (id, created_at)
) GROUP BY ALL
"""

OVERLAPPING_PAIRS = f"""
WITH {MATCHES},
sized AS (SELECT query_id, id, count(*) OVER (PARTITION BY query_id) AS size FROM matches)
SELECT a.query_id AS query_a, b.query_id AS query_b, count(*) AS shared_posts,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.id = b.id AND a.query_id < b.query_id
GROUP BY a.query_id, b.query_id, a.size, b.size HAVING jaccard >= 0.5
"""

TERM_FANOUT = f"""
WITH {POSTS}, {QUERY_TERMS},
counts AS (
    SELECT term, count(DISTINCT query_id) AS queries, count(DISTINCT id) AS posts, count(id) AS hits
    FROM query_terms LEFT JOIN postings USING (term) GROUP BY term
)
SELECT *, hits / nullif(sum(hits) OVER (), 0) AS hit_share FROM counts
"""

REGION_COVERAGE = f"""
WITH {MATCHES},
located AS (
    SELECT id, {IN_REGION} AS inside FROM (
        SELECT id, coordinates.coordinates AS point, place.bounding_box.coordinates AS rings FROM posts
    )
)
SELECT query_id, count(id) FILTER (inside) AS inside_posts,
    count(id) FILTER (NOT inside) AS outside_posts, count(id) FILTER (inside IS NULL) AS unlocated_posts
FROM standing_queries LEFT JOIN matches USING (query_id) LEFT JOIN located USING (id)
GROUP BY query_id
"""

MAP_CELLS = f"""
WITH {MATCHES},
points AS (
    SELECT id, user_id, coordinates.coordinates[1] AS x, coordinates.coordinates[2] AS y FROM posts
)
SELECT query_id, floor(x)::INT AS lon_cell, floor(y)::INT AS lat_cell,
    count(*) AS posts, count(DISTINCT user_id) AS authors
FROM matches JOIN points USING (id) WHERE abs(x) <= 180 AND abs(y) <= 90 GROUP BY ALL
"""

TOP_HASHTAGS = f"""
WITH {MATCHES},
tags AS (SELECT id, lower(unnest(entities.hashtags).text) AS hashtag FROM posts),
counts AS (
    SELECT query_id, hashtag, count(DISTINCT id) AS posts
    FROM matches JOIN tags USING (id) WHERE hashtag <> '' GROUP BY ALL
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY posts DESC, hashtag)::INT AS hashtag_no,
    hashtag, posts
FROM counts QUALIFY hashtag_no <= 5
"""
