"""Tests for the quantized prefilter, which allows false positives but no false negatives."""

import numpy as np
import pytest

from nearsay.operators.sieve import QuantizedPrefilter
from tests.support import normalize_rows


def compute_candidate_mask(query_vectors, word_vectors, thresholds):
    rows, columns = QuantizedPrefilter(word_vectors).passing(
        query_vectors, thresholds, most_share=1
    )
    mask = np.zeros((len(query_vectors), len(word_vectors)), bool)
    mask[rows, columns] = True
    return mask


@pytest.mark.parametrize("width", [1, 2, 8, 64, 300])
def test_keeps_all_pairs_at_or_above_threshold(width):
    rng = np.random.default_rng(width)
    queries = normalize_rows(rng.normal(size=(203, width)))
    words = normalize_rows(
        np.vstack(
            [queries, -queries, queries + rng.normal(0, width**-0.5, queries.shape)]
        )
    )
    similarities = queries @ words.T
    for rank in (1, 2, 10, 200):
        thresholds = np.sort(similarities)[:, -rank]
        assert compute_candidate_mask(queries, words, thresholds)[
            similarities >= thresholds[:, None]
        ].all()


@pytest.mark.parametrize("width", [2, 64, 300])
def test_keeps_pairs_meeting_either_query_or_word_threshold(width):
    rng = np.random.default_rng(width)
    queries, words = (
        normalize_rows(rng.normal(size=(count, width))) for count in (203, 1700)
    )
    query_thresholds = rng.uniform(0, 1, len(queries))
    word_thresholds = rng.uniform(0, 1, len(words))
    expected = np.nonzero(
        queries @ words.T >= np.minimum(query_thresholds[:, None], word_thresholds)
    )
    candidates = QuantizedPrefilter(words, word_thresholds).passing(
        queries, query_thresholds, most_share=1
    )
    assert set(zip(*expected)) <= set(zip(*candidates))


@pytest.mark.parametrize("size", [20, 31, 45, 60, 83, 124, 205])
def test_keeps_pairs_when_quantization_rounds_all_components_down(size):
    vectors = normalize_rows(
        [np.roll([1] * size + [0] * size, shift) for shift in range(size)]
    )
    assert compute_candidate_mask(vectors, vectors[:1], vectors @ vectors[0]).all()


def test_nan_vector_does_not_affect_other_vectors():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(8, 64)))
    vectors[2] = np.nan
    assert (
        compute_candidate_mask(vectors, vectors, np.full(8, 0.9))
        == np.diag(np.arange(8) != 2)
    ).all()


def test_returns_none_for_too_many_candidates_or_no_effective_threshold():
    vectors = normalize_rows(np.ones((40, 64)))
    assert (
        QuantizedPrefilter(vectors).passing(vectors, np.ones(40), most_share=0.1)
        is None
    )
    assert (
        QuantizedPrefilter(vectors).passing(vectors, -np.ones(40), most_share=1) is None
    )
