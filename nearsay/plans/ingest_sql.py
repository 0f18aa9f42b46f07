"""DuckDB reference queries for :mod:`nearsay.plans.ingest`."""

from nearsay.plans.common_sql import ENGLISH_MESSAGES, PAYLOADS, QUERY_TERMS

_ASCII_TOKENS = r"""
list_filter(string_split(replace(regexp_replace(
    regexp_replace(lower(coalesce(text, '')), '[^\x00-\x7F]', '', 'g'), '[^a-z0-9'']+', ' ', 'g'
), '''s', ''), ' '), lambda piece: piece <> '')"""

DECODED_STATUSES = f"""
WITH {PAYLOADS},
fields AS (
    SELECT seq, id, body ->> '$.lang' AS lang, body ->> '$.text' AS text,
        body ->> '$.user.name' AS username,
        coalesce(json_array_length(body, '$.entities.hashtags'), 0)::INT AS hashtag_count,
        (body ->> '$.coordinates.coordinates[0]')::DOUBLE AS x,
        (body ->> '$.coordinates.coordinates[1]')::DOUBLE AS y
    FROM payloads WHERE id IS NOT NULL
)
SELECT seq, CASE WHEN body IS NULL THEN 'broken' WHEN id IS NULL THEN 'other' ELSE 'status' END AS kind,
    id, lang, text, username, hashtag_count,
    if(y IS NULL, NULL, x) AS longitude, if(x IS NULL, NULL, y) AS latitude
FROM objects LEFT JOIN fields USING (seq)
"""

DAILY_LAGS = f"""
WITH {PAYLOADS}
SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
    list_sort(list(epoch_ms(arrived_at) - (body ->> '$.timestamp_ms')::BIGINT)) AS lags
FROM payloads WHERE id IS NOT NULL AND regexp_full_match(body ->> '$.timestamp_ms', '[0-9]{{1,15}}')
GROUP BY ALL
"""

REJECTED_RECORDS = f"""
WITH {PAYLOADS}
SELECT * FROM (
    SELECT 'status_messages' AS source_table, seq AS record_id, CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_json_object' END AS reason
    FROM objects
    UNION ALL
    SELECT 'query_messages', seq, CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN NOT contains(payload, ':') THEN 'no_delimiter'
        WHEN payload LIKE ':%' THEN 'empty_key'
        WHEN split_part(payload, ':', 2) = '' THEN 'empty_body' END
    FROM query_messages
    UNION ALL
    SELECT 'synonym_lines', line_id, CASE
        WHEN line = '' THEN 'empty'
        WHEN NOT contains(line, ';') THEN 'no_delimiter'
        WHEN line LIKE ';%' THEN 'empty_key'
        WHEN replace(substr(line, strpos(line, ';') + 1), ',', '') = '' THEN 'empty_body' END
    FROM synonym_lines
    UNION ALL
    SELECT 'keyed_lines', line_id, CASE
        WHEN line = '' THEN 'empty' WHEN NOT contains(line, ':') THEN 'no_delimiter' END
    FROM keyed_lines
) WHERE reason IS NOT NULL
"""

BACKFILLED_STORE = f"""
WITH {ENGLISH_MESSAGES}, {QUERY_TERMS},
counts AS (
    SELECT seq, count(DISTINCT query_id) AS queries
    FROM message_terms JOIN query_terms USING (term) GROUP BY seq
)
SELECT id, text, username, hashtags, coalesce(queries, 0) AS matched_queries
FROM english LEFT JOIN counts USING (seq)
"""

COMPACTED_STORE = f"""
WITH {ENGLISH_MESSAGES},
deleted AS (
    SELECT try_cast(body ->> '$.delete.status.id' AS BIGINT) AS id FROM objects
    WHERE json_type(body, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
)
SELECT id, text, username, hashtags, count(*) OVER (PARTITION BY id) AS copies
FROM english ANTI JOIN deleted USING (id)
QUALIFY seq = max(seq) OVER (PARTITION BY id)
"""

TOKENIZED_LINES = f"""
SELECT line_id, split_part(line, ':', 1) AS line_key, {_ASCII_TOKENS} AS tokens
FROM (SELECT *, substr(line, strpos(line, ':') + 1) AS text FROM keyed_lines WHERE contains(line, ':'))
"""

TOKENIZED_DOCUMENTS = f"""
SELECT *, len(tokens)::INT AS token_count FROM (SELECT doc_id, {_ASCII_TOKENS} AS tokens FROM documents)
"""
