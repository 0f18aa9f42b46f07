"""Test the toxicity model's gradients, windowing and held-out accuracy. Insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from nearsay.llm import queries, recurrent
from nearsay.llm.corpus import read_table
from nearsay.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    generate_random_text,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def model(spark, large_dir):
    return queries.train_corpus_toxicity_model(spark, large_dir)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def train_vocabulary(spark, clean_texts, toxic_texts):
    labels_df = create_df(
        spark,
        enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)),
        "doc_id bigint, toxic int",
    )
    return train_toxicity_model(
        create_documents_df(spark, enumerate(clean_texts + toxic_texts)),
        labels_df,
        steps=1,
    ).vocabulary


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in recurrent.init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 2))
    d_outputs = rng.normal(size=2)
    word_mask = np.arange(5)[:, None] < [5, 3]
    gradients, d_inputs = recurrent.forward_pass(weights, inputs, word_mask)[1](
        d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = recurrent.forward_pass(weights, inputs, word_mask)[0] @ d_outputs
        values += perturbation
        delta = (
            recurrent.forward_pass(weights, inputs, word_mask)[0] @ d_outputs - baseline
        )
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_detects_insult_at_any_position_in_long_text(spark, large_dir, model):
    texts = read_column_by_id(large_dir, "documents", "text")
    labels = read_column_by_id(large_dir, "labels", "toxic")
    words = (
        texts[next(doc_id for doc_id, label in labels.items() if not label)].split()[
            :50
        ]
        * 400
    )
    rows = [
        (pos, " ".join([*words[:pos], "you", "IDIOT!", *words[pos:]]))
        for pos in (0, 31, 9_999, len(words))
    ]
    non_toxic_df = drop_toxic(
        create_documents_df(spark, [*rows, (-1, " ".join(words))]), model
    )
    assert_rows_equal(non_toxic_df.select("doc_id", "score"), [(-1, "extra")])


def test_score_toxicity_handles_edge_cases(spark, model):
    documents_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, EDGE_CASE_TEXTS[-1]), (3, "one")]
    )
    scored_rows = collect_sorted_rows(
        score_toxicity(documents_df, model).select("doc_id", "score")
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] == 0 and scores[None] == pytest.approx(
        scores[9], abs=1e-6
    )
    assert_rows_equal(score_toxicity(create_documents_df(spark, []), model), [])


@pytest.mark.parametrize(
    "labels", [[], [(3, 0), (3, 0), (4, None), (None, 1), (0, 1), (2, 1), (99, 1)]]
)
def test_model_trained_without_toxic_examples_drops_no_rows(spark, labels):
    documents_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = train_toxicity_model(
        documents_df, create_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert drop_toxic(documents_df, model).count() == len(EDGE_CASE_TEXTS)


def test_large_vocabulary_retains_rare_word_counts(spark):
    common_words = [f"w{i}" for i in range(100_001)]
    texts = [
        " ".join(np.random.default_rng(seed).permutation(common_words))
        for seed in range(3)
    ]
    vocabulary = train_vocabulary(
        spark, ["w0"], [f"{texts[0]} dolt", f"{texts[1]} dolt", texts[2]]
    )
    assert vocabulary.look_up(pa.array(["dolt", "w0"]))[1].tolist() == [[0, 2], [1, 3]]
    assert (len(vocabulary.hashes), vocabulary.least_toxic) == (
        len(common_words) + 1,
        2,
    )


def test_training_deduplicates_texts_but_keeps_partial_overlaps(spark):
    overlapping_texts = [
        f"{generate_random_text(0, 100)} {generate_random_text(seed, 60)}"
        for seed in range(1, 31)
    ]
    duplicates = [
        generate_random_text(99, 200),
        generate_random_text(99, 200),
        f"{generate_random_text(99, 200)} dolt",
    ]
    assert train_vocabulary(
        spark, overlapping_texts + duplicates, duplicates
    ).totals == (len(overlapping_texts) + 1, 1)


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    small_dir = f"{data_root}/sf0.001"
    labels = read_column_by_id(small_dir, "labels", "toxic")
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels.items()
    ]
    create_df(spark, flipped_labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline_rows, flipped_rows = (
        sorted(collect_sorted_rows(queries.toxicity_scores(spark, path)))
        for path in (small_dir, str(tmp_path))
    )
    assert np.allclose(baseline_rows, flipped_rows, atol=1e-5)
    assert all(
        row[1] == is_held_out(row[0]) and row[3] == (row[2] >= 0.7)
        for row in baseline_rows
    )
