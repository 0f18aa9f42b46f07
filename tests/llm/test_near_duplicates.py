"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from nearsay.llm import corpus, queries
from nearsay.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from nearsay.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from nearsay.llm.shingle_sets import shingle_sets, similarity_sketches
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_random_text
from tests.support import assert_equals_sql, assert_rows_equal


def brute_force_duplicate_groups(texts, config):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        size = config.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in itertools.combinations(shingles, 2):
        overlap = (
            len(shingles[left_id] & shingles[right_id])
            if labels[left_id] != labels[right_id]
            else 0
        )
        if overlap and 100 * overlap >= config.percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_near_duplicate_corpus():
    """Generate many copies above and below the threshold, texts sharing a passage, and a long edit chain."""
    rng = random.Random(0)
    original = generate_random_text(1, 150)
    passage = generate_random_text(2, 120)
    texts = [apply_random_edits(original, rng.randint(0, 7), rng) for _ in range(250)]
    shared_passage_texts = [
        f"{passage} {generate_random_text(seed, rng.randint(5, 60))}"
        for seed in range(100, 220)
    ]
    texts += shared_passage_texts + [
        apply_random_edits(text, 2, rng) for text in shared_passage_texts[:40]
    ]
    texts += itertools.accumulate(
        range(60),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_random_text(3, 120),
    )
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 85, crowded_bucket=4, block_shingles=8000),
    ],
    ids=["plain", "tiny tiles"],
)
def test_groups_match_brute_force_for_dense_clusters_and_chains(spark, likeness):
    texts = generate_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts.items()), likeness
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(texts, likeness))


def test_edge_case_rows_and_threshold_boundary_without_broadcast(
    spark, like_large_data, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "two\twords", "É", "é", EDGE_CASE_TEXTS[8] + " more"]
        )
    )
    texts |= {
        -1: generate_random_text(5, 104),
        -2: generate_random_text(5, 84),
        -3: generate_random_text(6, 104),
        -4: generate_random_text(6, 83),
    }
    input_df = create_documents_df(
        spark, [*texts.items(), (3, "one"), (4, None), (None, "one")]
    )
    expected = brute_force_duplicate_groups(texts, SimilarityConfig())
    assert {(-1, 100, -2, False), (-3, 100, -3, True)} <= set(expected)
    assert_rows_equal(near_duplicate_groups(input_df), expected)

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_deduplicated = [
        (doc_id, texts[doc_id], "extra")
        for doc_id, *_, is_canonical in expected
        if is_canonical
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [*expected_deduplicated, (None, "one", "extra")],
    )


def test_empty_table(spark):
    assert_rows_equal(drop_near_duplicates(create_documents_df(spark, [])), [])


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_approximate_jaccard_similarity(size):
    def build_text(trial, start):
        return " ".join(f"{trial}.{number}" for number in range(start, start + size))

    texts = [
        build_text(trial, start) for trial in range(60) for start in (0, size // 3)
    ]
    sketches = similarity_sketches(shingle_sets(pa.array(texts), 1), 128)
    assert (sketches >> 40 < 2 * 128).all()
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert estimates.std() < 1.25 * np.sqrt(0.25 / 128)


def test_sample_corpus_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_components(spark, sample_dir)
    assert_equals_sql(groups_df, NEAR_DUPLICATE_COMPONENTS, sample_dir)
