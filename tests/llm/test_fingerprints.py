"""Test bottom-k sketch estimates against exact values for the full shingle sets."""

import pytest
from pyspark.sql import functions as F

from nearsay.llm import fingerprints
from nearsay.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    merge,
    estimate_jaccard,
    sketch,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    uses_python_udf,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

WORDS = generate_random_text(3, 6000).split()


def get_word_span(start, end):
    return " ".join(WORDS[start:end])


def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(spark):
    cases = [
        (get_word_span(0, 44), get_word_span(20, 84), 20 / 80, 20 / 40, 0),
        ("A  b\nC", "a b c", 1, 1, 0),
        ("a b", "b a", 0, 0, 0),
        (get_word_span(0, 4004), get_word_span(2000, 6000), 1 / 3, 1 / 2, 0.12),
        (get_word_span(0, 1004), get_word_span(0, 5004), 1 / 5, 1, 0.12),
    ]
    pairs_df = create_df(
        spark,
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "n int, one string, other string",
    )
    left = sketch(F.col("one"))
    right = sketch(F.col("other"))
    for n, *estimates in collect_sorted_rows(
        pairs_df.select(
            "n", estimate_jaccard(left, right), estimate_containment(left, right)
        )
    ):
        assert estimates == pytest.approx(cases[n][2:4], abs=cases[n][4])


def test_fingerprints_edge_case_rows(spark):
    sketches_df = fingerprints.fingerprint_documents(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    assert not uses_python_udf(sketches_df)
    sketch_col = F.col("sketch")
    null_sketch = F.lit(None).cast("array<long>")
    metrics = (
        sketch_to_hex(sketch_col),
        estimate_jaccard(sketch_col, sketch_col),
        estimate_jaccard(sketch_col, null_sketch),
        estimate_containment(sketch_col, sketch_col),
    )
    rows = sorted(
        map(tuple, sketches_df.select("doc_id", "n_shingles", *metrics).collect())
    )
    assert [row[1:] for row in rows[:3]] == [(0, "", 1, 1, None)] * 3
    assert all(row[3:] == (1, 0, 1) for row in rows[3:])
    assert rows[3][1] == rows[4][1] == 1 and rows[-1][2] == rows[-2][2]
    assert (
        rows[8][1] == pytest.approx(40_000, rel=0.25)
        and len(rows[8][2]) == 16 * fingerprints.SKETCH_SIZE
    )
    assert_rows_equal(
        fingerprints.fingerprint_documents(create_documents_df(spark, [])), []
    )


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    ((full_sketch,),) = collect_sorted_rows(
        spark.range(1).select(sketch(F.lit(get_word_span(0, 3000))))
    )
    partial_sketches = sketch(F.lit(get_word_span(0, 104))), sketch(
        F.lit(get_word_span(100, 3000))
    )
    assert_rows_equal(spark.range(1).select(merge(*partial_sketches)), [(full_sketch,)])

    chunks = [
        (None, get_word_span(start, min(start + 504, 3000)))
        for start in range(0, 3000, 500)
    ] * 2
    sketches_df = fingerprints.fingerprint_documents(
        create_documents_df(spark, [*chunks, (None, None), (1, "")])
    )
    assert_rows_equal(
        fingerprints.merge_sketches_by_key(sketches_df, ["doc_id"]),
        [(None, full_sketch), (1, [])],
    )
