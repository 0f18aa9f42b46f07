"""Test approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from nearsay.llm import queries
from nearsay.llm.stable_hashing import StableHasher, perturbation_sets
from nearsay.llm.vector_search import IndexSettings, nearest_neighbours
from tests.llm.samples import read_column_by_id
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    normalize_rows,
)


def create_embeddings_df(spark, rows):
    df = create_df(spark, rows, "vec_id bigint, embedding array<float>")
    return df.selectExpr(
        "*", "1 AS score", "2 AS rank", "3 AS query_id", "4 AS row", "5 AS n"
    )


def compute_recall(neighbours_df, vectors, query_ids):
    unit_vectors = normalize_rows(vectors)
    result_rows = sorted(collect_sorted_rows(neighbours_df))
    hits = 0
    for query_id in query_ids:
        scores = unit_vectors @ unit_vectors[query_id]
        neighbours = [row[1:] for row in result_rows if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(set(neighbours), key=lambda row: (-row[2], row[1]))
        assert all(
            n != query_id and score == pytest.approx(scores[n], abs=1e-12)
            for _, n, score in neighbours
        )
        hits += sum(
            score >= np.sort(np.delete(scores, query_id))[-5] - 1e-12
            for *_, score in neighbours
        )
    return hits / (5 * len(query_ids))


def test_recall_on_sample_table(spark, data_root):
    vectors = read_column_by_id(f"{data_root}/sf0.1", "embeddings", "embedding")
    neighbours_df = queries.embedding_neighbours(spark, f"{data_root}/sf0.1")
    assert (
        compute_recall(
            neighbours_df,
            [vectors[n] for n in sorted(vectors)],
            range(0, len(vectors), 50),
        )
        >= 0.9
    )


def test_recall_beyond_tuning_sample_with_skewed_cells_duplicates_and_outliers(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 24)).repeat(30, axis=0) + rng.normal(
        scale=0.1, size=(3000, 24)
    )
    vectors[:1000] = vectors[0] + rng.normal(scale=1e-3, size=(1000, 24))
    vectors[1000:1300] = vectors[1000]
    vectors[-20:] = rng.normal(size=(20, 24))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = IndexSettings(trial_queries=60, cell_rows=200)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 2 = 0"), embeddings_df, 5, settings
    )
    assert compute_recall(neighbours_df, vectors, range(0, 3000, 2)) >= 0.9


def test_handles_edge_cases_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    valid_vector_rows = [
        (10, [1, 0]),
        (10, [1, 0]),
        (12, [0, 2]),
        (11, [0, -1]),
        (13, [-3, 0]),
        (None, [1, 0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows]
    )
    expected = [(10, 1, 11, 0.0), (10, 2, 12, 0.0), (10, 3, 13, -1.0)]
    assert_rows_equal(
        nearest_neighbours(embeddings_df.filter("vec_id <= 10"), embeddings_df),
        expected,
    )


def test_empty_tables(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [1, 0]), (2, [0, 1])])
    empty_df = create_embeddings_df(spark, [])
    assert_rows_equal(nearest_neighbours(embeddings_df, empty_df), [])
    assert_rows_equal(nearest_neighbours(empty_df, embeddings_df), [])


def test_probes_are_distinct_and_earlier_probes_have_higher_hit_rates():
    assert len(perturbation_sets(2, 100)) == 3**2
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(500, 16)))
    neighbours = normalize_rows(points + rng.normal(scale=0.1, size=points.shape))
    hasher = StableHasher(16, tables=8, hashes=8, width=1.2, probes=32, seed=0)
    probes = hasher.probed_buckets(points)
    assert (np.diff(np.sort(probes)) != 0).all()
    hits = (probes == hasher.buckets(neighbours)[..., None]).sum(axis=(0, 1))
    assert hits[0] > hits[1:4].mean() > hits[4:16].mean() > hits[16:].mean() > 0
