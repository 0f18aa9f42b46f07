"""Tests that the k-NN self-join, which reuses each dot product for both words, matches brute force."""

import numpy as np
import pyarrow as pa
import pytest

from nearsay.operators import mutual
from nearsay.operators.dictionary import build_model_dictionary, filter_by_rank_range
from nearsay.operators.matrices import Block, Tile, to_list_array, pack, unpack
from nearsay.sources import schemas
from tests.support import assert_rows_equal, create_df, normalize_rows


def create_word_vectors_df(spark, vectors):
    return create_df(
        spark,
        [(f"{n:05}", n, row) for n, row in enumerate(vectors.tolist())],
        schemas.WORD_VECTORS,
    )


def brute_force_neighbours(vectors):
    scores = (normalize_rows(vectors) @ normalize_rows(vectors).T).round(6)
    np.fill_diagonal(scores, -2)
    nearest = np.argsort(-scores, kind="stable")[:, :10]
    return [
        (f"{a:05}", f"{b:05}", scores[a, b])
        for a in range(len(vectors))
        for b in nearest[a]
        if a != b
    ]


@pytest.mark.parametrize(
    "words, blocks", [(1, 5), (7, 6), (90, 9), (400, 27), (4000, 2), (4000, 3)]
)
def test_knn_self_join_is_exact_for_duplicate_similar_and_isolated_vectors(
    spark, words, blocks
):
    vectors = np.random.default_rng(blocks).normal(size=(words, 64))
    vectors[::11] = vectors[0]
    vectors[1::11] = 1 + vectors[1::11] / 300
    vectors_df = create_word_vectors_df(spark, vectors).drop("word_rank")
    assert_rows_equal(
        mutual.knn_self_join(vectors_df, 10, blocks), brute_force_neighbours(vectors)
    )


def test_knn_self_join_is_exact_when_scan_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(mutual, "BLOCKS_PER_STRIPE", 2)
    vectors = np.random.default_rng(0).normal(size=(300, 8))
    assert_rows_equal(
        mutual.knn_self_join(
            create_word_vectors_df(spark, vectors).drop("word_rank"), 10, 10
        ),
        brute_force_neighbours(vectors),
    )


def test_duplicate_vectors_are_candidates_only_if_they_win_tie_break():
    def build_block(start):
        words = [f"{start + n:05}" for n in range(20)]
        vectors = to_list_array(np.ones((20, 8), np.float32))
        block = Block.unpack(
            pack(pa.table({"word": words, "vector": vectors, "block": [start] * 20}))
        )
        top_k_state = mutual._update_top_k_state(
            block.rows, [Tile(block, block).best(10, block.floors())], 10
        )
        return Block.unpack(top_k_state["packed"][0].as_py())

    def count_candidates(query_block, vocab_block):
        return len(
            unpack(
                next(mutual._find_candidates(query_block, iter([vocab_block]), 10))[
                    "pairs"
                ][0].as_py()
            )
        )

    assert count_candidates(build_block(0), build_block(20)) == 200
    assert count_candidates(build_block(20), build_block(0)) == 0


def test_dictionary_for_large_rank_range_includes_only_requested_headwords(spark):
    vectors = np.random.default_rng(0).normal(size=(100, 8))
    vectors_df = create_word_vectors_df(spark, vectors)
    assert_rows_equal(
        build_model_dictionary(filter_by_rank_range(vectors_df, 10), vectors_df),
        brute_force_neighbours(vectors)[10 * 10 :],
    )
