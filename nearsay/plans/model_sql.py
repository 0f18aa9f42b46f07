"""DuckDB reference queries for the plans in :mod:`nearsay.plans.model` that have exact results."""

from nearsay.plans.common_sql import COSINES, FILE_PAIRS, MODEL

NEAREST_WORDS = (
    f"WITH {MODEL}, {COSINES} SELECT word, neighbour_no, synonym, score FROM neighbours"
)

FILE_SYNONYM_RANKS = f"""
WITH {MODEL}, {COSINES}, {FILE_PAIRS}
SELECT p.word, p.synonym, p.score, 1 + count(*) FILTER (rival.score > p.score) AS neighbour_no
FROM (SELECT * FROM file_pairs JOIN cosines USING (word, synonym)) p JOIN cosines rival USING (word)
GROUP BY ALL
"""

RETROFITTED_COMPONENTS = f"""
WITH RECURSIVE {MODEL}, {FILE_PAIRS},
originals AS (
    SELECT word, generate_subscripts(vector, 1)::INT AS dim_no,
        unnest(vector) / sqrt(list_dot_product(vector, vector)) AS original
    FROM model
),
partners AS (
    SELECT * FROM (SELECT word, synonym FROM file_pairs UNION SELECT synonym, word FROM file_pairs)
    WHERE word <> synonym
),
passes(step, word, dim_no, component) AS (
    SELECT 0, * FROM originals
    UNION ALL
    SELECT step + 1, o.word, o.dim_no, (original + avg(component)) / 2
    FROM passes JOIN partners ON passes.word = partners.synonym
    JOIN originals o ON o.word = partners.word AND o.dim_no = passes.dim_no
    WHERE step < 10 GROUP BY step, o.word, o.dim_no, original
)
SELECT word, dim_no, arg_max(component, step) AS component FROM passes GROUP BY word, dim_no
"""
