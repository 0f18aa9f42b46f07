"""DuckDB reference queries for :mod:`nearsay.plans.dictionary`."""

from nearsay.plans.common_sql import COSINES, DICTIONARY_KEYS, FILE_PAIRS, MODEL, POSTS

_LINKS = "links AS (SELECT * FROM synonym_pairs WHERE word <> '' AND synonym <> '' AND word <> synonym)"

DICTIONARY_WITH_FILES = f"""
WITH {FILE_PAIRS}
SELECT word, synonym, score FROM synonym_pairs ANTI JOIN file_pairs USING (word, synonym)
UNION ALL SELECT word, synonym, 1.0 FROM file_pairs
"""

DICTIONARY_WITH_MODEL = f"""
WITH {MODEL}, {COSINES}, {DICTIONARY_KEYS},
cached AS (
    SELECT dictionary_key AS word, synonym, arg_max(score, word_rank) AS score
    FROM dictionary_keys JOIN neighbours ON cleaned = neighbours.word
    WHERE word_rank >= 32070 AND outcome <> 'skipped' GROUP BY dictionary_key, synonym
)
SELECT word, synonym, score FROM synonym_pairs ANTI JOIN cached USING (word, synonym)
UNION ALL SELECT * FROM cached
"""

KEY_AUDIT = f"""
WITH {DICTIONARY_KEYS}
SELECT word, cleaned, outcome, dictionary_key,
    count(dictionary_key) OVER (PARTITION BY dictionary_key) AS key_words
FROM dictionary_keys
"""

SYNONYM_LISTS = """
SELECT word, list(synonym ORDER BY score, synonym) AS synonyms,
    count(*)::INT AS synonym_count, max(score) AS best_score
FROM synonym_pairs GROUP BY word
"""

EXPORTED_LINES = r"""
SELECT word, word || ';' || string_agg(synonym, ',' ORDER BY score, synonym) AS line
FROM synonym_pairs
WHERE regexp_full_match(word, '[^;\r\n]+') AND regexp_full_match(synonym, '[^,\r\n]+')
GROUP BY word
"""

TWO_WAY_DICTIONARY = f"""
WITH {_LINKS},
reversed AS (SELECT synonym AS word, word AS synonym, score AS back_score FROM links)
SELECT word, synonym, greatest(score, back_score) AS score,
    CASE WHEN links.score IS NULL THEN 'added' WHEN back_score IS NULL THEN 'stored'
        ELSE 'mutual' END AS origin
FROM links FULL JOIN reversed USING (word, synonym)
"""

USAGE_VERDICTS = f"""
WITH {POSTS},
usage AS (SELECT term AS synonym, count(*) AS holding FROM postings GROUP BY term)
SELECT word, synonym, coalesce(holding, 0) AS posts,
    CASE WHEN holding IS NULL THEN 'unseen'
        WHEN holding * 20 > (SELECT count(*) FROM posts) THEN 'too_common'
        ELSE 'keep' END AS verdict
FROM synonym_pairs LEFT JOIN usage USING (synonym)
"""

RESCORED_DICTIONARY = f"""
WITH {MODEL}
SELECT p.word, synonym, score AS stored_score,
    CASE WHEN a.word IS NULL AND b.word IS NULL THEN 'neither' WHEN a.word IS NULL THEN 'synonym_only'
        WHEN b.word IS NULL THEN 'word_only' ELSE 'both' END AS coverage,
    round(list_cosine_similarity(a.vector, b.vector), 6) AS model_score,
    model_score - score AS drift
FROM synonym_pairs p LEFT JOIN model a ON p.word = a.word LEFT JOIN model b ON synonym = b.word
"""

SYNONYM_GROUPS = f"""
WITH RECURSIVE {_LINKS},
edges AS (
    SELECT word, synonym FROM links WHERE score >= 0.7
    UNION SELECT synonym, word FROM links WHERE score >= 0.7
),
reachable(word, other) AS (
    SELECT DISTINCT word, word FROM edges
    UNION SELECT reachable.word, synonym FROM reachable JOIN edges ON other = edges.word
)
SELECT word, min(other) AS group_word, count(*) AS group_size FROM reachable GROUP BY word
"""

HUB_RANKS = f"""
WITH RECURSIVE {_LINKS},
nodes AS (
    SELECT word, sum(leaves) AS outgoing, sum(1 - leaves)::BIGINT AS listed_under, count(*) OVER () AS n
    FROM (SELECT word, 1 AS leaves FROM links UNION ALL SELECT synonym, 0 FROM links) GROUP BY word
),
ranks(step, word, outgoing, hub_score) AS (
    SELECT 0, word, outgoing, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, word, nodes.outgoing, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
    FROM (SELECT *, sum(if(outgoing = 0, hub_score, 0)) OVER () AS stranded FROM ranks)
    JOIN nodes USING (word)
    LEFT JOIN (
        SELECT synonym AS word, sum(hub_score / outgoing) AS received
        FROM ranks JOIN links USING (word) GROUP BY synonym
    ) USING (word)
    WHERE step < 20
)
SELECT word, hub_score, listed_under FROM ranks JOIN nodes USING (word) WHERE step = 20
"""
