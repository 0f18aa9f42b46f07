"""DuckDB reference queries for :mod:`nearsay.plans.index`."""

from nearsay.plans.common_sql import POSTS

INVERTED_INDEX = (
    f"WITH {POSTS} SELECT term, id, occurrences, first_position FROM postings"
)

RANKED_VOCABULARY = f"""
WITH {POSTS}
SELECT term, count(*) AS posts, sum(occurrences)::BIGINT AS occurrences,
    row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_rank,
    CASE WHEN term IN (SELECT word FROM word_vectors) THEN 'exact'
        WHEN term IN (SELECT lower(word) FROM word_vectors) THEN 'other_case'
        ELSE 'missing' END AS coverage
FROM postings GROUP BY term
"""

FREQUENT_TERMS = f"""
WITH {POSTS}
SELECT term, count(*) AS posts FROM postings
GROUP BY term HAVING count(*) * 200 >= (SELECT count(*) FROM posts)
"""

RELATED_TERMS = f"""
WITH {POSTS},
pairs AS (
    SELECT a.term, b.term AS related, count(*) AS together
    FROM words a JOIN words b ON a.id = b.id AND abs(a.place - b.place) <= 5 AND a.term <> b.term
    GROUP BY ALL
),
scored AS (
    SELECT *, round(ln(
        together::DOUBLE * sum(together) OVER ()
        / (sum(together) OVER (PARTITION BY term) * sum(together) OVER (PARTITION BY related))
    ), 6) AS pmi
    FROM pairs
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY pmi DESC, related)::INT AS related_no,
    related, together, pmi
FROM scored WHERE together >= 5 QUALIFY related_no <= 10
"""
