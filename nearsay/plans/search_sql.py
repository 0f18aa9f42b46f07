"""DuckDB reference queries for the results of :mod:`nearsay.plans.search`."""

from nearsay.plans.common_sql import (
    COSINES,
    DICTIONARY_KEYS,
    ENGLISH_MESSAGES,
    FILE_PAIRS,
    MATCHES,
    MODEL,
    POSTS,
    QUERY_TERMS,
    REGISTRATIONS,
    TOKEN,
    USABLE_PAIRS,
)

_MESSAGE_TERMS = f"""{REGISTRATIONS}, {USABLE_PAIRS},
registered_terms AS (
    SELECT seq, body AS term FROM registrations
    UNION ALL SELECT seq, term FROM registrations JOIN usable USING (body)
)"""

MATCHES_FROM_RAW_INPUTS = f"""
WITH {MODEL}, {COSINES}, {DICTIONARY_KEYS}, {FILE_PAIRS}, {REGISTRATIONS}, {ENGLISH_MESSAGES},
dictionary AS (
    SELECT dictionary_key AS word, synonym FROM dictionary_keys JOIN neighbours ON cleaned = neighbours.word
    UNION SELECT * FROM file_pairs
),
terms AS (
    SELECT query_id, body, body AS term FROM current_queries
    UNION SELECT query_id, body, synonym FROM current_queries JOIN dictionary
        ON word = body AND NOT contains(synonym, word)
)
SELECT query_id, id, bool_or(term = body) AS is_exact
FROM terms JOIN message_terms USING (term) GROUP BY ALL
"""

EXACT_TERM_MATCHES = f"""
WITH {POSTS} SELECT term AS query_id, id FROM postings WHERE term IN (SELECT word FROM synonym_pairs)
"""

EXPLAINED_MATCHES = f"""
WITH {POSTS}, {QUERY_TERMS}
SELECT query_id, id, bool_or(term IS NOT DISTINCT FROM body) AS is_exact, count(*)::INT AS terms_hit,
    arg_min(term, first_position) AS first_term, min(first_position) AS first_position
FROM postings JOIN query_terms USING (term) GROUP BY query_id, id
"""

CASELESS_MATCHES = f"""
WITH {POSTS}, {QUERY_TERMS}
SELECT query_id, id, NOT bool_or(p.term = q.term) AS is_new
FROM postings p JOIN query_terms q ON p.term = lower(q.term) GROUP BY ALL
"""

PHRASE_MATCHES = f"""
WITH {POSTS}, {QUERY_TERMS},
phrases AS (
    SELECT query_id, term, regexp_extract_all(lower(replace(term, '_', ' ')), {TOKEN}) AS phrase
    FROM query_terms WHERE len(phrase) > 1
),
starts AS (
    SELECT id, pieces, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT id, regexp_extract_all(lower(replace(text, '_', ' ')), {TOKEN}) AS pieces FROM posts)
)
SELECT query_id, term, id, count(*)::INT AS occurrences
FROM phrases JOIN starts ON piece = phrase[1] AND pieces[place : place + len(phrase) - 1] = phrase
GROUP BY ALL
"""

MATCHES_AS_OF = f"""
WITH {POSTS}, {_MESSAGE_TERMS},
versions AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY query_id ORDER BY sent_at, seq) AS next_at
    FROM registrations
)
SELECT DISTINCT query_id, id, seq, body
FROM versions JOIN registered_terms USING (seq) JOIN postings USING (term) JOIN posts USING (id)
WHERE sent_at <= created_at AND (next_at IS NULL OR created_at < next_at)
"""

LOOKBACK_MATCHES = f"""
WITH {POSTS}, {_MESSAGE_TERMS},
first_messages AS (
    SELECT * FROM registrations ANTI JOIN standing_queries USING (query_id)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY sent_at, seq) = 1
)
SELECT DISTINCT query_id, id, created_at
FROM first_messages JOIN registered_terms USING (seq) JOIN postings USING (term) JOIN posts USING (id)
WHERE created_at >= sent_at - INTERVAL 24 HOURS AND created_at < sent_at
"""

BEST_BY_BM25 = f"""
WITH {POSTS}, {QUERY_TERMS},
lengths AS (
    SELECT id, len(tokens) / avg(len(tokens)) OVER () AS relative_length, count(*) OVER () AS total
    FROM posts
),
weights AS (
    SELECT term, id, count(*) OVER (PARTITION BY term) AS holding,
        ln(1 + (total - holding + 0.5) / (holding + 0.5)) * 2.2 * occurrences
        / (occurrences + 1.2 * (0.25 + 0.75 * relative_length)) AS weight
    FROM postings JOIN lengths USING (id)
),
scores AS (
    SELECT query_id, id, round(sum(weight), 6) AS score
    FROM weights JOIN query_terms USING (term) GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)::INT AS hit_no,
    id, score
FROM scores QUALIFY hit_no <= 10
"""

BEST_BY_MEANING = f"""
WITH {MATCHES}, {MODEL},
components AS (
    SELECT word AS term, generate_subscripts(vector, 1) AS dim_no,
        unnest(vector) / sqrt(list_dot_product(vector, vector)) AS component
    FROM model
),
meanings AS (
    SELECT id, list(total ORDER BY dim_no) AS meaning FROM (
        SELECT id, dim_no, sum(component) AS total FROM postings JOIN components USING (term) GROUP BY ALL
    ) GROUP BY id HAVING max(abs(total)) > 0
),
scores AS (
    SELECT query_id, id, round(list_cosine_similarity(meaning, vector), 6) AS score
    FROM matches JOIN meanings USING (id) JOIN standing_queries USING (query_id)
    JOIN model ON word = terms[1]
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)::INT AS hit_no,
    id, score
FROM scores QUALIFY hit_no <= 10
"""

LONG_DOCUMENT_HITS = f"""
WITH postings AS (
    SELECT DISTINCT * FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text), {TOKEN})) AS term
        FROM documents WHERE lang = 'en'
    )
),
ranked_terms AS (
    SELECT term AS word, row_number() OVER (ORDER BY count(*) DESC, term) AS place
    FROM postings GROUP BY term
),
ranked_vectors AS (
    SELECT embedding::DOUBLE[] AS vector, row_number() OVER (ORDER BY vec_id) AS place FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND (list_max(embedding) > 0 OR list_min(embedding) < 0)
),
model AS (SELECT word, vector FROM ranked_terms JOIN ranked_vectors USING (place)),
{COSINES},
terms AS (
    SELECT word, word AS term FROM model
    UNION ALL SELECT word, synonym FROM neighbours WHERE NOT contains(synonym, word)
)
SELECT word, count(*) FILTER (term = word) AS exact_docs, count(DISTINCT doc_id) AS expanded_docs
FROM terms JOIN postings USING (term) GROUP BY word
"""
