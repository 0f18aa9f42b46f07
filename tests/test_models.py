"""Tests for vector search and trained models against brute-force results and held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from nearsay import layouts
from nearsay.operators import approximate_neighbours, graph, neighbours, synonym_filter
from nearsay.operators.clustering import cluster_vectors
from nearsay.operators.compression import Projection
from nearsay.plans import model
from nearsay.plans.common_sql import FILE_PAIRS, MODEL, POSTS
from nearsay.plans.ingest_sql import TOKENIZED_LINES
from nearsay.session import session_settings
from nearsay.sources import schemas
from nearsay.sources.inputs import read_input, read_inputs
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    normalize_rows,
    write_inputs,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_normalized_vectors(data_dir):
    words, vectors = zip(
        *collect_sorted_rows(run_sql(f"WITH {MODEL} SELECT * FROM model", data_dir))
    )
    return dict(zip(words, normalize_rows(vectors)))


def rank_neighbours(unit_vectors):
    """Map each word to all other words as (score, word) pairs, by descending cosine similarity."""
    matrix = np.array(list(unit_vectors.values()))
    ranked = {}
    for word, scores in zip(unit_vectors, (matrix @ matrix.T).round(6).tolist()):
        candidates = (pair for pair in zip(scores, unit_vectors) if pair[1] != word)
        ranked[word] = sorted(candidates, key=lambda pair: (-pair[0], pair[1]))
    return ranked


def assert_high_neighbour_recall(actual, ranked):
    neighbours_by_word = defaultdict(list)
    for word, synonym, score, _ in sorted(actual, key=lambda row: row[3]):
        neighbours_by_word[word].append((score, synonym))
    for word, pairs in neighbours_by_word.items():
        assert len(pairs) <= 10
        assert pairs == [pair for pair in ranked[word] if pair in pairs]
    hits = sum(score >= ranked[word][:10][-1][0] for word, _, score, _ in actual)
    assert hits >= 0.9 * sum(len(pairs[:10]) for pairs in ranked.values())


@pytest.fixture(scope="module")
def model_with_copies(spark):
    """Return a word vector DataFrame and its brute-force neighbour rankings.

    The model has 600 words, a third of which share one vector, plus one word with a zero vector.
    """
    vectors = np.random.default_rng(0).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    words = [f"{'w𝒳ｚ'[i % 7 % 3]}{i}" for i in range(600)]
    rows = [
        (word, 0, vector)
        for word, vector in zip([*words, "zero"], [*vectors.tolist(), [0.0] * 8])
    ]
    return create_df(spark, rows, schemas.WORD_VECTORS), rank_neighbours(
        dict(zip(words, normalize_rows(vectors)))
    )


@pytest.mark.parametrize("block_rows", [130, 10_000])
def test_exact_search_is_independent_of_block_size(
    spark, model_with_copies, block_rows
):
    vectors_df, ranked = model_with_copies
    expected = [
        (w, other, s, n)
        for w in ranked
        for n, (s, other) in enumerate(ranked[w][:10], 1)
    ]
    assert_rows_equal(
        neighbours.nearest_words(vectors_df, vectors_df, block_rows=block_rows),
        expected,
    )

    sampled_pairs = [
        (w, *ranked[w][i][::-1]) for w in list(ranked)[:20] for i in (0, 150, 598)
    ]
    expected = [
        (w, other, s, 1 + sum(score > s for score, _ in ranked[w]))
        for w, other, s in sampled_pairs
    ]
    pairs_df = create_df(spark, sampled_pairs, "word string, synonym string")
    assert_rows_equal(
        neighbours.compute_neighbour_ranks(pairs_df, vectors_df, block_rows), expected
    )


def test_approximate_search_handles_cell_spanning_multiple_blocks(model_with_copies):
    vectors_df, ranked = model_with_copies
    assert_high_neighbour_recall(
        collect_sorted_rows(
            approximate_neighbours.nearest_words(vectors_df, block_rows=90)
        ),
        ranked,
    )


def test_approximate_neighbours_meet_recall_target(spark, data_dir):
    ranked = rank_neighbours(load_normalized_vectors(data_dir))
    assert_high_neighbour_recall(
        collect_sorted_rows(model.approx_top_neighbours(spark, data_dir)), ranked
    )

    true_pairs = {
        (a, b, score)
        for a in ranked
        for score, b in ranked[a]
        if a < b and score >= 0.8
    }
    actual = collect_sorted_rows(model.approx_similar_word_pairs(spark, data_dir))
    assert set(actual) <= true_pairs
    assert len(set(actual)) == len(actual) >= 0.9 * len(true_pairs) > 0


def test_finds_rare_similar_pairs_among_unrelated_words(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64))
    vectors[:40] = vectors[40:80] + rng.normal(scale=0.5, size=(40, 64))
    rows = [(f"w{i:04}", i, vector) for i, vector in enumerate(vectors.tolist())]
    actual = collect_sorted_rows(
        approximate_neighbours.similar_pairs(
            create_df(spark, rows, schemas.WORD_VECTORS)
        )
    )
    assert {pair[:2] for pair in actual} <= {
        (f"w{i:04}", f"w{i + 40:04}") for i in range(40)
    }
    assert len(actual) >= 36


def test_recall_holds_for_clustered_model_with_isolated_pairs(spark):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(300, 64))[np.arange(20_000) % 300] + rng.normal(
        0, 1.1, (20_000, 64)
    )
    planes = np.linalg.qr(rng.normal(size=(200, 64, 2))).Q
    vectors = np.vstack(
        [planes @ [1, 0], planes @ [0.83, (1 - 0.83**2) ** 0.5], clustered]
    )
    vectors_df = create_df(
        spark,
        [(f"{i:05}", i, v) for i, v in enumerate(vectors.tolist())],
        schemas.WORD_VECTORS,
    )
    actual_pairs = {
        pair[:2]
        for pair in collect_sorted_rows(
            approximate_neighbours.similar_pairs(vectors_df)
        )
    }
    assert len(actual_pairs & {(f"{i:05}", f"{i + 200:05}") for i in range(200)}) >= 190

    unit_vectors = normalize_rows(vectors)
    nearest_df = approximate_neighbours.nearest_words(vectors_df)
    tenth_best = np.sort(unit_vectors[::20] @ unit_vectors.T)[:, -11].round(6)
    scores = collect_sorted_rows(
        nearest_df.filter("int(word) % 20 = 0").select("word", "score")
    )
    assert sum(
        score >= tenth_best[int(word) // 20] for word, score in scores
    ) >= 0.9 * 10 * len(tenth_best)


def test_clustering_raises_when_not_converged(model_with_copies):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_vectors(model_with_copies[0], unsettled_share=0, most_steps=1)


def test_clusters_converge_around_centroids(spark, data_dir, tmp_path):
    unit_vectors = load_normalized_vectors(data_dir)
    words, clusters, distances = zip(
        *collect_sorted_rows(model.cluster_word_vectors(spark, data_dir, str(tmp_path)))
    )
    assert sorted(words) == sorted(unit_vectors)
    points, clusters, cluster_ids = (
        np.array([unit_vectors[w] for w in words]),
        np.array(clusters),
        sorted(set(clusters)),
    )
    means = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    squared_distances = np.square(points[:, None] - means).sum(axis=2)
    assigned_distances = squared_distances[
        np.arange(len(words)), np.searchsorted(cluster_ids, clusters)
    ]

    assert np.allclose(distances, assigned_distances)
    assert np.mean(assigned_distances <= squared_distances.min(axis=1)) >= 0.95
    assert set(cluster_ids) <= set(range(50)) and (
        len(words) < 500 or len(cluster_ids) >= 45
    )
    assignments = {(*point, cluster_id) for point, cluster_id in zip(points, clusters)}
    assert len(assignments) == len(np.unique(points, axis=0))
    centroids = sorted(
        collect_sorted_rows(
            layouts.CLUSTER_CENTROIDS.at(spark, tmp_path / "centres").read()
        )
    )
    assert np.allclose([centroid for _, _, centroid in centroids], means)


def test_compression_minimizes_reconstruction_error_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    unit_vectors = load_normalized_vectors(data_dir)
    actual = collect_sorted_rows(
        model.compress_word_vectors(spark, data_dir, str(tmp_path))
    )
    words, squared_norms, reduced, residuals = zip(*actual)
    centred = np.array([unit_vectors[word] for word in words]) - np.mean(
        list(unit_vectors.values()), axis=0
    )
    assert sorted(words) == sorted(unit_vectors)
    assert np.allclose(squared_norms, np.square(centred).sum(axis=1))
    assert sum(residuals) == pytest.approx(
        np.square(np.linalg.svdvals(centred)[16:]).sum()
    )

    projection = Projection.from_row(
        layouts.PROJECTION.at(spark, tmp_path / "projection").read()
    )
    assert np.allclose(projection.directions @ projection.directions.T, np.eye(16))
    assert np.allclose(reduced, centred @ projection.directions.T)


def test_trained_vectors_give_high_similarity_to_held_out_synonym_pairs(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    trained = collect_sorted_rows(
        model.train_word_vectors(spark, data_dir, str(tmp_path))
    )
    trained.sort(key=lambda row: row[2])
    counts = Counter(
        token
        for *_, tokens in collect_sorted_rows(run_sql(TOKENIZED_LINES, data_dir))
        for token in tokens
    )
    frequent_words = sorted(
        (-count, word) for word, count in counts.items() if count >= 5
    )
    assert [row[:3] for row in trained] == [
        (word, -count, n) for n, (count, word) in enumerate(frequent_words)
    ]
    stored_df = layouts.WORD_VECTORS.at(spark, tmp_path / "model").read()
    assert_rows_equal(
        stored_df, [(word, rank, vector) for word, _, rank, vector in trained]
    )

    word_index = {row[0]: row[2] for row in trained}
    unit_vectors = normalize_rows(row[3] for row in trained)
    scores = unit_vectors @ unit_vectors.T
    percentile_ranks = [
        np.mean(
            scores[word_index[word]] < scores[word_index[word], word_index[synonym]]
        )
        for word, synonym, score in collect_sorted_rows(
            read_input(spark, data_dir, "synonym_pairs")
        )
        if score >= 0.7
        and word != synonym
        and word in word_index
        and synonym in word_index
    ]
    assert np.mean(percentile_ranks) >= 0.9


def test_training_assigns_vector_to_word_without_context(spark, tmp_path):
    lines = enumerate(["k:alone", "k:a b", "no colon", "k:"] * 5 + ["k:rare a"])
    trained = collect_sorted_rows(
        model.train_word_vectors(spark, write_inputs(tmp_path, keyed_lines=lines))
    )
    assert [row[:3] for row in trained] == [("a", 6, 0), ("alone", 5, 1), ("b", 5, 2)]
    assert np.allclose(np.linalg.norm([row[3] for row in trained], axis=1), 1)


def get_validated_suggestions(spark, data_dir):
    """Validate the structure of the suggestions, then return the synonyms per new word and the model vocabulary."""
    vocabulary = {
        word
        for (word,) in collect_sorted_rows(
            run_sql("SELECT word FROM word_vectors", data_dir)
        )
    }
    frequent_terms_sql = (
        f"WITH {POSTS} SELECT term FROM postings GROUP BY term HAVING count(*) >= 20"
    )
    suggestions = defaultdict(list)
    for word, *entry in sorted(
        collect_sorted_rows(model.learn_synonyms_for_new_words(spark, data_dir))
    ):
        suggestions[word].append(entry)
    assert (
        set(suggestions)
        == {
            term
            for (term,) in collect_sorted_rows(run_sql(frequent_terms_sql, data_dir))
        }
        - vocabulary
    )
    for entries in suggestions.values():
        ranks, synonyms, scores = zip(*entries)
        assert ranks == tuple(range(1, min(10, len(vocabulary)) + 1))
        assert len(set(synonyms) & vocabulary) == len(ranks)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        word: {synonym for _, synonym, _ in entries}
        for word, entries in suggestions.items()
    }, vocabulary


def test_most_new_words_get_a_synonym_from_held_out_dictionary(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    suggestions, vocabulary = get_validated_suggestions(spark, data_dir)
    expected_synonyms = defaultdict(set)
    for word, synonym, _ in collect_sorted_rows(
        read_input(spark, data_dir, "synonym_pairs")
    ):
        if word in suggestions and synonym in vocabulary:
            expected_synonyms[word].add(synonym)
    assert (
        np.mean(
            [
                bool(suggestions[word] & expected_synonyms[word])
                for word in expected_synonyms
            ]
        )
        >= 0.7
    )


def test_new_word_without_context_gets_entire_small_vocabulary_as_suggestions(
    spark, tmp_path
):
    posts = [{"id": i, "text": "lonely", "lang": "en"} for i in range(20)]
    vectors = [("unused", 0, [1.0] * 64), ("zero", 1, [0.0] * 64)]
    suggestions, _ = get_validated_suggestions(
        spark, write_inputs(tmp_path, statuses=posts, word_vectors=vectors)
    )
    assert suggestions == {"lonely": {"unused", "zero"}}


def test_pair_classifier_scores_all_pairs_and_meets_cosine_baseline(
    spark, data_dir, tmp_path
):
    labelled_pairs_sql = f"""
        WITH {MODEL}, {FILE_PAIRS}
        SELECT p.word, p.synonym,
            CASE WHEN f.word IS NOT NULL THEN 1 WHEN p.word IN (SELECT word FROM file_pairs) THEN 0 END,
            list_cosine_similarity(a.vector, b.vector)
        FROM synonym_pairs p JOIN model a ON a.word = p.word JOIN model b ON b.word = p.synonym
        LEFT JOIN file_pairs f ON f.word = p.word AND f.synonym = p.synonym WHERE p.word <> p.synonym"""
    expected = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_sql(labelled_pairs_sql, data_dir))
    }
    actual = collect_sorted_rows(
        model.learn_synonym_filter(spark, data_dir, str(tmp_path))
    )
    assert {row[:2]: row[2] for row in actual} == {
        pair: label for pair, (label, _) in expected.items()
    }
    assert all(0 <= row[3] <= 1 for row in actual)

    labels, probabilities, cosines = np.array(
        [(*row[2:], expected[row[:2]][1]) for row in actual if row[2] is not None]
    ).T

    def area_under_roc(scores):
        return (1 + np.sign(scores[labels == 1, None] - scores[labels == 0]).mean()) / 2

    if min(Counter(labels).values()) >= 100:
        assert area_under_roc(probabilities) >= area_under_roc(cosines)
        assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)
    report = layouts.CLASSIFIER_QUALITY.at(spark, tmp_path / "quality").read().first()
    assert report.area_under_roc == pytest.approx(
        area_under_roc(probabilities), abs=0.01
    )

    classifier_df = layouts.PAIR_CLASSIFIER.at(spark, tmp_path / "classifier").read()
    classifier = synonym_filter.PairClassifier.from_row(classifier_df)
    features_df = synonym_filter.build_pair_features(
        *read_inputs(spark, data_dir, "synonym_pairs", "word_vectors")
    )
    assert features_df.filter(classifier.probability().between(0, 1)).count() == len(
        actual
    )


def test_cross_fit_prevents_label_leakage_within_word(spark):
    def predict_probabilities(own_label):
        rows = [("own", own_label, [1.0] * len(synonym_filter.FEATURES))]
        rows += [
            (f"w{i}", 1, [i / 20] * len(synonym_filter.FEATURES)) for i in range(20)
        ]
        pairs_df = create_df(
            spark, rows, "word string, label int, features array<double>"
        )
        scored_df, _ = synonym_filter.cross_fit(pairs_df)
        return dict(collect_sorted_rows(scored_df.select("word", "probability")))

    with_positive_label = predict_probabilities(1)
    with_negative_label = predict_probabilities(0)
    assert with_positive_label["own"] == pytest.approx(with_negative_label["own"])
    assert with_positive_label != pytest.approx(with_negative_label)


def test_synonym_groups_connect_long_chains_across_partitions(spark, like_large_data):
    chain = [f"c{i}" for i in random.Random(0).sample(range(1000), 1000)]
    pairs = [(a, b, 0.7) for a, b in zip(chain, chain[1:])] + [
        (f"s{i}", "the hub", 1.0) for i in range(500)
    ]
    dictionary_df = create_df(
        spark, [*pairs, ("c0", "s0", 0.69)], schemas.SYNONYM_PAIRS
    ).repartition(16)
    expected = [(word, "c0", 1000) for word in chain] + [
        (f"s{i}", "s0", 501) for i in range(500)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert_rows_equal(
            graph.find_synonym_groups(dictionary_df),
            [*expected, ("the hub", "s0", 501)],
        )


def test_neighbour_ranking_scans_vocabulary_once_per_word(spark, monkeypatch):
    query_counts = []
    compare_all = neighbours.compare_all

    def spy_compare_all(queries_df, *args):
        query_counts.append(queries_df.count())
        return compare_all(queries_df, *args)

    monkeypatch.setattr(neighbours, "compare_all", spy_compare_all)
    vectors_df = create_df(
        spark,
        [(f"w{n}", [1.0, n / 10]) for n in range(20)],
        "word string, vector array<float>",
    )
    pairs_df = create_df(
        spark, [("w0", f"w{n}") for n in range(1, 20)], "word string, synonym string"
    )
    ranks_df = neighbours.compute_neighbour_ranks(pairs_df, vectors_df)
    assert_rows_equal(
        ranks_df.select("synonym", "neighbour_no"), [(f"w{n}", n) for n in range(1, 20)]
    )
    assert query_counts == [1]
