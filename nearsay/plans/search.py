"""Plans that run standing queries against archived posts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.jobs.search import search_from_scratch
from nearsay.operators import matching, relevance
from nearsay.operators.long_documents import search_frequent_words
from nearsay.operators.registry import (
    build_exact_queries,
    run_per_distinct_term_list,
    get_valid_registrations,
)
from nearsay.operators.statuses import LANGUAGE, get_searchable_posts
from nearsay.sources.inputs import repartition_if_small, read_inputs
from nearsay.sources.scratch import new_scratch_path


def synonym_search_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the search pipeline from raw inputs and return each query's matches, flagging exact ones.

    Writes ``dictionary``, ``registry``, ``store``, ``deliveries`` and ``quarantine``.
    """
    vectors, lines, queries, posts = read_inputs(
        spark,
        data_dir,
        "word_vectors",
        "synonym_lines",
        "query_messages",
        "status_messages",
    )
    posts = repartition_if_small(posts, "seq")
    return search_from_scratch(
        vectors, lines, queries, posts, output or new_scratch_path(spark)
    ).read()


def match_exact_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match posts against one exact query per dictionary word (the largest possible registry)."""
    statuses, pairs = read_inputs(spark, data_dir, "statuses", "synonym_pairs")
    return matching.match(
        get_searchable_posts(statuses), build_exact_queries(pairs)
    ).select("query_id", "id")


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match with details of the matching terms."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return matching.explain(get_searchable_posts(statuses), queries)


def match_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match terms case-insensitively and flag the additional matches."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return matching.match_ignoring_case(get_searchable_posts(statuses), queries)


def match_unicode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches retained, added and removed by tokenizing on Unicode word boundaries."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return matching.compare_tokenizers(get_searchable_posts(statuses), queries)


def match_phrase_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match multi-word terms as phrases and count their occurrences in each post."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return matching.match_phrases(get_searchable_posts(statuses), queries)


def match_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each post against the query versions in effect at its creation time."""
    statuses, messages, pairs = read_inputs(
        spark, data_dir, "statuses", "query_messages", "synonym_pairs"
    )
    posts = get_searchable_posts(statuses, "created_at")
    return matching.match_as_of(posts, get_valid_registrations(messages), pairs)


def new_query_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new query against posts from the 24 hours before its registration."""
    statuses, messages, queries, pairs = read_inputs(
        spark,
        data_dir,
        "statuses",
        "query_messages",
        "standing_queries",
        "synonym_pairs",
    )
    posts = get_searchable_posts(statuses, "created_at")
    return matching.match_lookback_window(
        posts, get_valid_registrations(messages), queries, pairs
    )


def ranked_synonym_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten posts by BM25 score."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return run_per_distinct_term_list(
        queries, partial(relevance.best_by_bm25, get_searchable_posts(statuses))
    )


def rerank_matches_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten matches by cosine similarity to the query word."""
    statuses, queries, vectors = read_inputs(
        spark, data_dir, "statuses", "standing_queries", "word_vectors"
    )
    rerank = partial(
        relevance.best_by_meaning, get_searchable_posts(statuses), vectors=vectors
    )
    return run_per_distinct_term_list(queries, rerank)


def long_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for frequent words in long English documents, with and without synonym expansion."""
    documents, embeddings = read_inputs(spark, data_dir, "documents", "embeddings")
    return search_frequent_words(
        documents.filter(F.col("lang") == LANGUAGE), embeddings
    )
