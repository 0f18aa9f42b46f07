"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

TOKEN = r"'[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*'"

POSTS = f"""
posts AS (
    SELECT DISTINCT ON (id) *, regexp_extract_all(lower(coalesce(text, '')), {TOKEN}) AS tokens
    FROM statuses WHERE lang = 'en'
),
words AS (SELECT id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place FROM posts),
postings AS (
    SELECT id, term, count(*)::INT AS occurrences, min(place)::INT AS first_position
    FROM words GROUP BY id, term
)"""

QUERY_TERMS = """
query_terms AS (
    SELECT DISTINCT * FROM (
        SELECT query_id, terms[1] AS body, unnest(terms) AS term FROM standing_queries
    ) WHERE term IS NOT NULL
)"""

MATCHES = f"""{POSTS}, {QUERY_TERMS},
matches AS (
    SELECT query_id, id, created_at, bool_or(term IS NOT DISTINCT FROM body) AS is_exact
    FROM postings JOIN query_terms USING (term) JOIN posts USING (id)
    GROUP BY ALL
)"""

STORED_BODIES = """
bodies AS (SELECT query_id, terms[1] AS body FROM standing_queries WHERE terms[1] <> '')"""

PAYLOADS = """
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM status_messages
),
payloads AS (
    SELECT *, CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.id' AS BIGINT) END AS id
    FROM objects
)"""

ENGLISH_MESSAGES = f"""{PAYLOADS},
english AS (
    SELECT seq, id, arrived_at, body ->> '$.text' AS text, body ->> '$.user.name' AS username,
        coalesce(array_to_string(body ->> '$.entities.hashtags[*].text', '# '), '') AS hashtags
    FROM payloads WHERE id IS NOT NULL AND (body ->> '$.lang') = 'en'
),
message_terms AS (
    SELECT DISTINCT * FROM (
        SELECT seq, id, arrived_at, unnest(regexp_extract_all(lower(text), {TOKEN})) AS term
        FROM english
    )
)"""

REGISTRATIONS = """
registrations AS (
    SELECT seq, sent_at, split_part(payload, ':', 1) AS query_id, split_part(payload, ':', 2) AS body
    FROM query_messages WHERE query_id <> '' AND body <> ''
),
current_queries AS (SELECT query_id, arg_max(body, seq) AS body FROM registrations GROUP BY query_id)"""

USABLE_PAIRS = """
usable AS (
    SELECT word AS body, synonym AS term, score FROM synonym_pairs WHERE NOT contains(synonym, word)
)"""

FILE_PAIRS = """
line_pairs AS (
    SELECT DISTINCT * FROM (
        SELECT line_id, loaded_at, split_part(lowered, ';', 1) AS word,
            unnest(string_split(substr(lowered, strpos(lowered, ';') + 1), ',')) AS synonym
        FROM (SELECT *, lower(line) AS lowered FROM synonym_lines WHERE contains(line, ';'))
    ) WHERE word <> '' AND synonym <> ''
),
file_pairs AS (SELECT DISTINCT word, synonym FROM line_pairs)"""

MODEL = """
model AS (
    SELECT word, vector::DOUBLE[] AS vector FROM word_vectors
    WHERE list_max(vector) > 0 OR list_min(vector) < 0
)"""

COSINES = """
cosines AS (
    SELECT a.word, b.word AS synonym, round(list_cosine_similarity(a.vector, b.vector), 6) AS score
    FROM model a JOIN model b ON a.word <> b.word
),
neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY score DESC, synonym)::INT AS neighbour_no
    FROM cosines QUALIFY neighbour_no <= 10
)"""

DICTIONARY_KEYS = r"""
cleaned_words AS (
    SELECT word, word_rank, regexp_replace(word, '[^\x00-\x7F]', '', 'g') AS cleaned FROM word_vectors
),
dictionary_keys AS (
    SELECT *, CASE outcome WHEN 'folded' THEN lower(cleaned) WHEN 'kept' THEN cleaned END
        AS dictionary_key
    FROM (
        SELECT *, CASE
            WHEN cleaned = '' OR cleaned NOT IN (SELECT word FROM word_vectors) THEN 'skipped'
            WHEN lower(cleaned) NOT IN (SELECT word FROM word_vectors) THEN 'folded'
            ELSE 'kept' END AS outcome
        FROM cleaned_words
    )
)"""

FOLLOWERS = """
choices AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY subscriber, query_id ORDER BY sent_at, seq) AS next_at
    FROM subscription_events WHERE subscriber IS NOT NULL AND query_id IS NOT NULL
),
followers AS (
    SELECT subscriber, query_id, max(seq) AS seq FROM choices
    GROUP BY subscriber, query_id HAVING arg_max(action, seq) = 'subscribe'
)"""

# Nullable boolean expression over the ``point`` and ``rings`` columns.
IN_REGION = """
CASE WHEN point[1] IS NOT NULL AND point[2] IS NOT NULL
THEN point[1] BETWEEN -126.5625 AND -61.171875 AND point[2] BETWEEN 30.448674 AND 44.087585
ELSE (
    SELECT min(p[1]) <= -61.171875 AND max(p[1]) >= -126.5625
        AND min(p[2]) <= 44.087585 AND max(p[2]) >= 30.448674
    FROM (SELECT unnest(flatten(rings)) AS p) WHERE p[1] IS NOT NULL AND p[2] IS NOT NULL
) END"""
