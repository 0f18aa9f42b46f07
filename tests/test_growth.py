"""Test that shuffle volume and memory usage scale linearly with input size, not quadratically."""

import math
import re
import tracemalloc
from functools import partial
from typing import NamedTuple
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.operators import (
    approximate_neighbours,
    cooccurrence,
    embedding,
    graph,
    neighbours,
    relevance,
)
from nearsay.operators.blocks import compare_blocks, store_blocks
from nearsay.operators.components import connected_components
from nearsay.operators.dictionary import build_model_dictionary, filter_by_rank_range
from nearsay.operators.iteration import propagate_values
from nearsay.operators.long_documents import search_frequent_words
from nearsay.operators.matrices import Block, Tile, to_list_array, best_pairs, pack
from nearsay.plans import index, search
from nearsay.session import session_settings
from nearsay.sources import schemas
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    status_json,
    normalize_rows,
    write_inputs,
)

VOCABULARY_SIZE = 1200


class Exchange(NamedTuple):
    is_broadcast: bool
    has_vectors: bool
    rows: int
    size: int


@pytest.fixture
def exchanges(spark, monkeypatch):
    """Return a function that runs a query and lists its shuffle and broadcast exchanges.

    The list includes exchanges from every DataFrame the test has checkpointed or written to Parquet.
    """
    materialized_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def spy_checkpoint(df):
        materialized_dfs.append(df)
        return original_checkpoint(df)

    def spy_parquet(writer, path):
        writer._df.collect()
        materialized_dfs.append(writer._df)
        original_parquet(writer, path)

    def iter_exchanges(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            yield from iter_exchanges(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            yield from iter_exchanges(node.plan())
        elif name in ("ShuffleExchangeExec", "BroadcastExchangeExec"):
            is_broadcast = name.startswith("Broadcast")
            schema = node.schema().catalogString()
            metric_names = (
                "numOutputRows" if is_broadcast else "shuffleRecordsWritten"
            ), "dataSize"
            has_vectors = (
                bool(re.search("array<(float|double)>", schema))
                or schema.count("double") >= 64
            )
            yield Exchange(
                is_broadcast,
                has_vectors,
                *(node.longMetric(key).value() for key in metric_names),
            )
        children = node.children()
        for i in range(children.size()):
            yield from iter_exchanges(children.apply(i))

    def collect_exchanges(result_df):
        result_df.collect()
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in [*materialized_dfs, result_df]
        ]
        return [exchange for plan in plans for exchange in iter_exchanges(plan)]

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return collect_exchanges


def count_exchanged_vectors(exchanges):
    return sum(exchange.rows for exchange in exchanges if exchange.has_vectors)


def create_random_model(spark, num_words=VOCABULARY_SIZE):
    vectors = np.random.default_rng(0).normal(size=(num_words, 64)).tolist()
    return create_df(
        spark,
        [(f"w{n}", n, vector) for n, vector in enumerate(vectors)],
        schemas.WORD_VECTORS,
    )


def test_approximate_search_does_not_reshuffle_vectors_per_block(spark, exchanges):
    neighbours_df = approximate_neighbours.nearest_words(
        create_random_model(spark), block_rows=400
    )
    # Each vector is shuffled once for deduplication, once per partitioning, once per search
    # and at most once to join with its score threshold.
    assert (
        7 * VOCABULARY_SIZE
        <= count_exchanged_vectors(exchanges(neighbours_df))
        <= 8 * VOCABULARY_SIZE
    )


def test_finds_synonym_groups_without_broadcast_joins(spark, exchanges):
    pairs_df = create_df(
        spark, [(f"w{n}", f"w{n + 1}", 1.0) for n in range(4)], schemas.SYNONYM_PAIRS
    )
    components_df = connected_components(pairs_df.drop("score"), edges_per_chunk=2)
    assert_rows_equal(components_df, [(f"w{n}", "w0") for n in range(1, 5)])
    assert not any(
        exchange.is_broadcast
        for exchange in exchanges(graph.find_synonym_groups(pairs_df))
    )


def test_reranking_shuffles_vectors_per_partition_not_per_post(
    spark, exchanges, like_large_data
):
    cores = spark.sparkContext.defaultParallelism
    posts_df = spark.range(100 * cores).selectExpr("id", "'w0 w1 w2 w3 w4' AS text")
    registry_df = create_df(spark, [("q", ["w0", "w1"])], schemas.STANDING_QUERIES)
    reranked_df = relevance.best_by_meaning(
        posts_df, registry_df, create_random_model(spark, 5)
    )
    assert 0 < count_exchanged_vectors(exchanges(reranked_df)) <= 6 * (cores + 2)
    assert [row.id for row in sorted(reranked_df.collect())] == list(range(10))


def test_rare_term_exchange_size_scales_with_document_frequency(spark, exchanges):
    text_expr = "concat('rare', id, if(id % 2 = 0, ' even', ''), if(id % 3 = 0, ' third', '')) AS text"
    documents_df = spark.range(42_000).selectExpr("id AS doc_id", text_expr)
    embeddings_df = create_df(
        spark,
        [(0, [1.0, 0.0]), (1, [1.0, 1.0])],
        "vec_id bigint, embedding array<float>",
    )
    hits_df = search_frequent_words(documents_df, embeddings_df, width=2)
    assert max(exchange.size for exchange in exchanges(hits_df)) < 128 * 42_000
    assert sorted(hits_df.collect()) == [
        ("even", 21_000, 28_000),
        ("third", 14_000, 28_000),
    ]


def test_propagation_aggregates_each_word_from_one_partition_grid_row(spark):
    edges_df = spark.range(2500).selectExpr(
        "string(id % 50) AS source", "string(id DIV 50) AS word"
    )
    values_df = spark.range(50).selectExpr("string(id) AS word", "1 AS value")

    def aggregate_messages(messages_df):
        with_partition_id_df = messages_df.withColumn("task", F.spark_partition_id())
        return with_partition_id_df.groupBy("word").agg(
            F.sum("value").alias("value"), F.count_distinct("task").alias("n")
        )

    cores = spark.sparkContext.defaultParallelism
    _, sums, task_counts = zip(
        *collect_sorted_rows(
            propagate_values(edges_df, values_df, aggregate_messages, passes=1)
        )
    )
    assert sums == (50,) * 50
    assert max(task_counts) <= math.ceil(cores / math.isqrt(cores))


def test_similar_pairs_shuffles_vectors_once_per_partitioning_and_once_as_queries(
    spark, exchanges
):
    pairs_df = approximate_neighbours.similar_pairs(
        create_random_model(spark), block_rows=400
    )
    assert count_exchanged_vectors(exchanges(pairs_df)) == 5 * VOCABULARY_SIZE


def test_exact_search_shuffles_vectors_once_per_side(spark, exchanges):
    model_df = create_random_model(spark)
    exchange_metrics = exchanges(
        neighbours.nearest_words(model_df, model_df, block_rows=300)
    )
    assert count_exchanged_vectors(exchange_metrics) == 2 * VOCABULARY_SIZE
    assert max(exchange.rows for exchange in exchange_metrics) == 10 * VOCABULARY_SIZE


def create_vector_block(vectors, offset=0):
    words = [f"{offset + n:06}" for n in range(len(vectors))]
    return Block.unpack(
        pack(
            pa.table(
                {"word": words, "vector": to_list_array(vectors.astype(np.float32))}
            )
        )
    )


@pytest.mark.parametrize("spread", [0, 1e-3, 1e-2, 10])
def test_float32_prefilter_preserves_exact_results_for_near_ties(spread):
    vectors = 1 + np.random.default_rng(0).normal(0, spread, (900, 64))
    scores = (normalize_rows(vectors) @ normalize_rows(vectors).T).round(6)
    np.fill_diagonal(scores, -2)
    nearest = np.argsort(-scores, kind="stable")[:, :10]
    blocks = (
        create_vector_block(vectors[offset : offset + 300], offset)
        for offset in (600, 0, 300)
    )
    expected = [
        (f"{a:06}", f"{b:06}", scores[a, b]) for a in range(900) for b in nearest[a]
    ]
    assert_rows_equal(best_pairs(create_vector_block(vectors), blocks, 10), expected)


def test_task_peak_memory_does_not_grow_with_model_size():
    rng = np.random.default_rng(0)

    def measure_peak_memory(num_blocks):
        tracemalloc.start()
        candidate_blocks = (
            create_vector_block(rng.normal(size=(1000, 64)), 1000 * n)
            for n in range(1, num_blocks + 1)
        )
        best_pairs(
            create_vector_block(rng.normal(size=(200, 64))), candidate_blocks, 10
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert 1.2 * measure_peak_memory(3) > measure_peak_memory(60)


def test_rank_range_dictionary_shuffles_model_once(spark, exchanges):
    model_df = create_random_model(spark)
    pairs_df = build_model_dictionary(filter_by_rank_range(model_df, 0, 600), model_df)
    assert count_exchanged_vectors(exchanges(pairs_df)) == VOCABULARY_SIZE + 600


def test_context_aggregation_does_not_shuffle_a_vector_per_edge(
    spark, exchanges, monkeypatch
):
    texts = [f"new w{n}" for n in range(60)] + [
        f"w{a} w{b}" for a in range(60) for b in range(a)
    ]
    posts_df = create_df(spark, enumerate(texts * 2), "id bigint, text string")
    empty_df = create_df(
        spark, [], "word string, neighbour_no int, synonym string, score double"
    )
    monkeypatch.setattr(embedding, "nearest_words", lambda *_, **__: empty_df)
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "24"}
    ):
        exchange_metrics = exchanges(
            embedding.suggest_synonyms_for_new_words(
                posts_df, create_random_model(spark, 60)
            )
        )
    assert (
        0
        < count_exchanged_vectors(exchange_metrics)
        <= 61 * (2 * math.isqrt(spark.sparkContext.defaultParallelism) + 5)
    )


def assert_no_full_postings_aggregation(plan):
    assert "Generate" in plan
    assert not re.search(r"Aggregate\(keys?=\[term#\d+, id#", plan)


def test_explain_matches_avoids_full_postings_aggregation(spark, sample_dir):
    explained_df = search.explain_matches(spark, sample_dir)
    assert_no_full_postings_aggregation(get_executed_plan(explained_df))
    assert (
        explained_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )


def test_full_dictionary_shuffles_model_once_per_side(spark, exchanges):
    model_df = create_random_model(spark)
    assert (
        count_exchanged_vectors(exchanges(build_model_dictionary(model_df, model_df)))
        == 2 * VOCABULARY_SIZE
    )


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_inverted_index_avoids_full_postings_aggregation(
    spark, sample_dir, written_plans
):
    index.build_inverted_index(spark, sample_dir)
    assert_no_full_postings_aggregation(*written_plans)


def test_unicode_index_avoids_full_postings_aggregation(
    spark, sample_dir, written_plans
):
    index.unicode_boundary_index(spark, sample_dir)
    assert_no_full_postings_aggregation(*written_plans)


def test_cooccurrence_partition_count_scales_with_input_size(
    spark, monkeypatch, written_plans
):
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 100)
    sentences_df = spark.range(0, 10 * num_tasks, 1, 1).selectExpr(
        "array('a', 'b') AS tokens"
    )
    pairs_df = cooccurrence.compute_pmi(sentences_df)
    assert f"RoundRobinPartitioning({num_tasks})" in written_plans[0]
    assert_rows_equal(
        pairs_df,
        [
            ("a", "b", 10 * num_tasks, math.log(2)),
            ("b", "a", 10 * num_tasks, math.log(2)),
        ],
    )


def test_corpus_vocabulary_avoids_full_postings_aggregation(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        index.index,
        "number_rows",
        lambda df, _, output_col: df.withColumn(output_col, F.lit(0)),
    )
    assert_no_full_postings_aggregation(
        get_executed_plan(index.corpus_vocabulary(spark, sample_dir))
    )


def test_sparse_candidates_are_scored_in_one_batch():
    vectors = np.random.default_rng(0).normal(size=(20_000, 64))
    tile = Tile(
        create_vector_block(vectors[::-1000], len(vectors)),
        create_vector_block(vectors),
    )
    expected = [(f"{20_000 + n:06}", f"{19_999 - 1000 * n:06}", 1.0) for n in range(20)]
    (pairs,) = tile.at_least(0.9)
    assert_rows_equal(pairs, expected)
    assert_rows_equal(
        tile.best(10, np.full(20, 0.9)),
        [(n, *pair[1:]) for n, pair in enumerate(expected)],
    )


@pytest.fixture
def archive_of(spark, tmp_path, monkeypatch):
    """Return a function that writes enough five-token posts for the given tasks per core, at 100 posts per task."""
    monkeypatch.setattr(
        "nearsay.operators.statuses.TEXT_BYTES_PER_TASK", 900, raising=False
    )

    def write_archive(tasks_per_core):
        num_posts = 100 * tasks_per_core * spark.sparkContext.defaultParallelism
        posts = [{"id": n, "text": "a b c d a", "lang": "en"} for n in range(num_posts)]
        return write_inputs(tmp_path / str(num_posts), statuses=posts), num_posts

    return write_archive


def assert_sort_size_per_task_is_bounded(spark, archive_of, build_index):
    for tasks_per_core in (1, 4):
        input_dir, num_posts = archive_of(tasks_per_core)
        postings_df = build_index(spark, input_dir)
        assert (
            max(
                size
                for _, size in collect_sorted_rows(
                    postings_df.groupBy(F.input_file_name()).count()
                )
            )
            <= 2 * 400
        )
        term_stats = [("a", 2, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, 4)]
        assert_rows_equal(
            postings_df,
            [
                (term, n, *stats)
                for n in range(num_posts)
                for term, *stats in term_stats
            ],
        )


def test_inverted_index_sort_size_per_task_is_bounded(spark, archive_of):
    assert_sort_size_per_task_is_bounded(spark, archive_of, index.build_inverted_index)


def test_unicode_index_sort_size_per_task_is_bounded(spark, archive_of):
    assert_sort_size_per_task_is_bounded(
        spark, archive_of, index.unicode_boundary_index
    )


def test_corpus_vocabulary_partition_size_is_bounded(spark, archive_of, monkeypatch):
    partition_sizes = []
    original_index_entries = index.index.index_entries

    def spy_index_entries(posts_df):
        partition_sizes.extend(
            size
            for _, size in collect_sorted_rows(
                posts_df.groupBy(F.spark_partition_id()).count()
            )
        )
        return original_index_entries(posts_df)

    monkeypatch.setattr(index.index, "index_entries", spy_index_entries)
    input_dir, num_posts = archive_of(4)
    expected = [
        (term, num_posts, num_posts * "abcda".count(term), n, "missing")
        for n, term in enumerate("abcd")
    ]
    assert_rows_equal(index.corpus_vocabulary(spark, input_dir), expected)
    assert max(partition_sizes) <= 2 * 100


def test_query_vectors_are_sent_to_python_once_regardless_of_block_count(
    spark, monkeypatch
):
    payload_sizes, df_class = [], type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        payload_sizes.extend(
            len(value)
            for row in collect_sorted_rows(df)
            for value in row
            if isinstance(value, bytes)
        )
        return original_map_in_arrow(df, *args)

    def count_pairs(query_block, candidate_blocks):
        return [
            pa.table({"pairs": [len(query_block) * sum(map(len, candidate_blocks))]})
        ]

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    stored_blocks = store_blocks(
        create_random_model(spark, 8).withColumn("block", F.col("word_rank")), 8
    )
    pair_counts_df = compare_blocks(
        create_random_model(spark), stored_blocks, 1, count_pairs, "pairs bigint", 300
    )
    assert (
        sum(num_pairs for (num_pairs,) in collect_sorted_rows(pair_counts_df))
        == 8 * VOCABULARY_SIZE
    )
    assert sum(payload_sizes) < 1.5 * VOCABULARY_SIZE * 64 * 4


def test_only_first_candidate_block_uses_full_matrix_multiplication(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(30_000, 64))
    product_counts = []
    original_strips = Tile._strips
    vectors[::1500] = vectors[0]
    scores = (normalize_rows(vectors[:101]) @ normalize_rows(vectors).T).round(6)
    np.fill_diagonal(scores, -2)
    nearest = np.argsort(-scores, kind="stable")[:, :10]

    def spy_strips(*args):
        for rows, columns, products in original_strips(*args):
            product_counts.append(products.size)
            yield rows, columns, products

    monkeypatch.setattr(Tile, "_strips", spy_strips)
    blocks = (
        create_vector_block(vectors[offset : offset + 15_000], offset)
        for offset in (15_000, 0)
    )
    expected = [
        (f"{a:06}", f"{b:06}", scores[a, b]) for a in range(101) for b in nearest[a]
    ]
    assert_rows_equal(
        best_pairs(create_vector_block(vectors[:101]), blocks, 10), expected
    )
    assert sum(product_counts) == 101 * 15_000


def test_end_to_end_search_prunes_multi_block_model_without_losing_synonyms(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    product_count = spark.sparkContext.accumulator(0)
    vectors = np.repeat(rng.normal(size=(100, 64)), 60, axis=0) + rng.normal(
        0, 0.5, (6000, 64)
    )
    scores = (normalize_rows(vectors) @ normalize_rows(vectors).T).round(6)
    np.fill_diagonal(scores, -2)
    nearest = [np.argsort(-row, kind="stable")[:11].tolist() for row in scores]
    # Synthetic model and posts: one post for the query word and one for each nearest neighbour.
    input_dir = write_inputs(
        tmp_path / "inputs",
        word_vectors=[
            (f"w{n:04}", n, vector) for n, vector in enumerate(vectors.tolist())
        ],
        query_messages=[{"seq": 0, "payload": "q:w0000"}],
        status_messages=[
            {"seq": n, "payload": status_json(n, f"w{n:04}")} for n in [0, *nearest[0]]
        ],
    )

    def spy_best_pairs(*search_args):
        original_strips = Tile._strips

        def spy_strips(*args):
            for rows, columns, products in original_strips(*args):
                product_count.add(products.size)
                yield rows, columns, products

        with mock.patch.object(Tile, "_strips", spy_strips):
            return best_pairs(*search_args)

    two_block_search = partial(neighbours.nearest_words, block_rows=3000)
    monkeypatch.setattr("nearsay.operators.dictionary.nearest_words", two_block_search)
    monkeypatch.setattr(neighbours, "best_pairs", spy_best_pairs)
    matches_df = search.synonym_search_end_to_end(spark, input_dir, str(tmp_path))
    assert_rows_equal(matches_df, [("q", n, n == 0) for n in [0, *nearest[0][:10]]])
    expected = [
        (f"w{a:04}", f"w{b:04}", scores[a, b])
        for a in range(6000)
        for b in nearest[a][:10]
    ]
    assert_rows_equal(
        layouts.DICTIONARY.at(spark, tmp_path / "dictionary").read(), expected
    )
    assert 0 < product_count.value < 0.6 * scores.size


def test_end_to_end_search_compares_each_unordered_pair_once(
    spark, tmp_path, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(VOCABULARY_SIZE, 64))
    scores = (normalize_rows(vectors) @ normalize_rows(vectors).T).round(6)
    np.fill_diagonal(scores, -2)
    nearest = np.argsort(-scores, kind="stable")[:, :11].tolist()
    # Synthetic model and posts: one post for the query word and one for each nearest neighbour.
    input_dir = write_inputs(
        tmp_path / "inputs",
        word_vectors=[
            (f"w{n:04}", n, vector) for n, vector in enumerate(vectors.tolist())
        ],
        query_messages=[{"seq": 0, "payload": "q:w0000"}],
        status_messages=[
            {"seq": n, "payload": status_json(n, f"w{n:04}")} for n in [0, *nearest[0]]
        ],
    )
    comparison_count = spark.sparkContext.accumulator(0)
    original_screened = Tile._screened

    def spy_screened(tile, *args):
        comparison_count.add(len(tile.heads) * len(tile.words))
        return original_screened(tile, *args)

    small_block_search = partial(neighbours.nearest_words, block_rows=100)
    monkeypatch.setattr(
        "nearsay.operators.dictionary.nearest_words", small_block_search
    )
    monkeypatch.setattr(Tile, "_screened", spy_screened)
    matches_df = search.synonym_search_end_to_end(spark, input_dir, str(tmp_path))
    assert_rows_equal(matches_df, [("q", n, n == 0) for n in [0, *nearest[0][:10]]])
    expected = [
        (f"w{a:04}", f"w{b:04}", scores[a, b])
        for a in range(VOCABULARY_SIZE)
        for b in nearest[a][:10]
    ]
    assert_rows_equal(
        layouts.DICTIONARY.at(spark, tmp_path / "dictionary").read(), expected
    )
    assert 0.5 * scores.size < comparison_count.value < 0.6 * scores.size
