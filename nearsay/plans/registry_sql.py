"""DuckDB reference queries for the results of :mod:`nearsay.plans.registry`."""

from nearsay.plans.common_sql import (
    FILE_PAIRS,
    QUERY_TERMS,
    REGISTRATIONS,
    STORED_BODIES,
    TOKEN,
    USABLE_PAIRS,
)

REGISTRY_WITH_DICTIONARY_WORDS = """
SELECT DISTINCT word AS query_id, 1 AS term_no, word AS term FROM synonym_pairs
UNION ALL
SELECT query_id, generate_subscripts(terms, 1)::INT, unnest(terms)
FROM standing_queries WHERE query_id NOT IN (SELECT word FROM synonym_pairs)
"""

TERM_CHANGES = f"""
WITH {STORED_BODIES}, {QUERY_TERMS}, {USABLE_PAIRS},
fresh AS (
    SELECT query_id, body AS term FROM bodies
    UNION SELECT query_id, term FROM bodies JOIN usable USING (body)
),
kept AS (SELECT query_id, term FROM query_terms WHERE body <> '')
SELECT *, 'added' AS change FROM (SELECT * FROM fresh EXCEPT SELECT * FROM kept)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM kept EXCEPT SELECT * FROM fresh)
"""

QUERY_AUDIENCES = """
WITH pairs AS (
    SELECT query_id, arg_max(action, seq) = 'subscribe' AS follows,
        bool_or(action = 'subscribe') AS ever_followed, max(sent_at) AS last_at
    FROM subscription_events WHERE subscriber IS NOT NULL GROUP BY query_id, subscriber
)
SELECT query_id, count(*) FILTER (follows) AS followers,
    CASE WHEN bool_or(follows) THEN 'followed' WHEN bool_or(ever_followed) THEN 'retired'
        ELSE 'never_followed' END AS state,
    max(last_at) AS last_event_at
FROM standing_queries LEFT JOIN pairs USING (query_id) GROUP BY query_id
"""

REGISTRY_HISTORY = f"""
WITH {REGISTRATIONS},
changes AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY query_id ORDER BY sent_at, seq) AS changed
    FROM registrations
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY query_id ORDER BY sent_at, seq)::INT AS version_no
    FROM changes
)
SELECT query_id, version_no, body, count(*) AS messages, min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY query_id ORDER BY version_no) AS valid_to
FROM numbered GROUP BY query_id, version_no, body
"""

TERMS_AS_REGISTERED = f"""
WITH {REGISTRATIONS}, {USABLE_PAIRS}, {FILE_PAIRS}
SELECT seq, query_id, term, max(origin) AS origin FROM (
    SELECT seq, query_id, body AS term, 'body' AS origin FROM registrations
    UNION ALL SELECT seq, query_id, term, 'stored' FROM registrations JOIN usable USING (body)
    UNION ALL SELECT seq, query_id, synonym, 'file' FROM registrations JOIN line_pairs
        ON word = body AND loaded_at <= sent_at AND NOT contains(synonym, word)
) GROUP BY ALL
"""

MULTI_HOP_TERMS = f"""
WITH RECURSIVE {STORED_BODIES},
paths(body, term, hops, strength) AS (
    SELECT DISTINCT body, body, 0, 1::DOUBLE FROM bodies
    UNION
    SELECT body, synonym, hops + 1, strength * score FROM paths JOIN synonym_pairs ON term = word
    WHERE hops < 4 AND score > 0 AND score <= 1 AND round(strength * score, 6) >= 0.5
)
SELECT query_id, term, min(hops) AS hops, round(max(strength), 6) AS strength
FROM bodies JOIN paths USING (body) WHERE term = body OR NOT contains(term, body)
GROUP BY query_id, term
"""

EQUIVALENCE_GROUPS = """
SELECT query_id, min(query_id) OVER alike AS canonical_id, count(*) OVER alike AS group_size,
    len(term_set)::INT AS distinct_terms
FROM (SELECT query_id, list_sort(list_distinct(terms)) AS term_set FROM standing_queries)
WINDOW alike AS (PARTITION BY term_set)
"""

UNMATCHABLE_TERMS = f"""
WITH {QUERY_TERMS},
checked AS (
    SELECT query_id, term, CASE
        WHEN len(tokens) = 0 THEN 'no_token' WHEN len(tokens) > 1 THEN 'several_tokens'
        WHEN tokens[1] = term THEN NULL WHEN tokens[1] = lower(term) THEN 'upper_case'
        ELSE 'stray_characters' END AS reason
    FROM (SELECT *, regexp_extract_all(lower(term), {TOKEN}) AS tokens FROM query_terms)
)
SELECT *, query_id NOT IN (SELECT query_id FROM checked WHERE reason IS NULL) AS query_is_dead
FROM checked WHERE reason IS NOT NULL
"""
