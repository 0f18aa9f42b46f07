"""Batch search jobs: the end-to-end pipeline from raw inputs to matches, and ad hoc index lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.functions.word_boundaries import token_pattern
from nearsay.operators.dictionary import (
    build_file_dictionary,
    build_model_dictionary,
    upsert_pairs,
)
from nearsay.operators.expansion import get_body_terms, expand
from nearsay.operators.joins import fan_out_join
from nearsay.operators.lines import parse_query_messages, parse_synonym_lines, rejected
from nearsay.operators.matching import match_with_exact_flag
from nearsay.operators.registry import get_current_registrations
from nearsay.operators.statuses import decode, to_documents
from nearsay.session import run_concurrently
from nearsay.sources.scratch import cached, materialize
from nearsay.sources.store import Table

# Maximum number of terms to push down to the index scan as a filter, which enables file skipping.
_MAX_LOOKUP_TERMS = 1000


def search_from_scratch(
    vectors: DataFrame,
    synonym_lines: DataFrame,
    query_messages: DataFrame,
    status_messages: DataFrame,
    output_dir: str,
    unicode_words: bool = False,
) -> Table:
    """Build ``dictionary``, ``registry``, ``store``, ``quarantine`` and ``deliveries`` in ``output_dir``.

    Each step reads the previous step's output and fully overwrites its own table, so rerunning after
    a failure produces the same tables.
    """
    spark = vectors.sparkSession
    dictionary = layouts.DICTIONARY.at(spark, f"{output_dir}/dictionary")
    registry = layouts.REGISTRY.at(spark, f"{output_dir}/registry")
    store = layouts.DOCUMENTS.at(spark, f"{output_dir}/store")
    quarantine = layouts.QUARANTINE.at(spark, f"{output_dir}/quarantine")
    deliveries = layouts.MATCHED_POSTS.at(spark, f"{output_dir}/deliveries")

    def prepare_queries() -> None:
        dictionary.replace(
            upsert_pairs(
                build_model_dictionary(vectors, vectors),
                build_file_dictionary(synonym_lines),
            )
        )
        registry.replace(
            expand(get_current_registrations(query_messages), dictionary.read())
        )

    def quarantine_invalid_records() -> None:
        quarantine.replace(
            rejected(decoded, "status_messages")
            .union(rejected(parse_query_messages(query_messages), "query_messages"))
            .union(rejected(parse_synonym_lines(synonym_lines), "synonym_lines"))
        )

    with cached(decode(status_messages)) as decoded:
        run_concurrently(spark, prepare_queries, quarantine_invalid_records)
        posts = to_documents(decoded)
        pattern = token_pattern(unicode_words)
        texts = posts.select("seq", "id", "text")
        matches = materialize(match_with_exact_flag(texts, registry.read(), pattern))
        match_counts = matches.groupBy("seq", "id").agg(
            F.count("*").alias("matched_queries")
        )
        posts_with_counts = posts.join(match_counts, ["seq", "id"], "left").fillna(
            0, "matched_queries"
        )
        unique_matches = matches.groupBy("query_id", "id").agg(
            F.bool_or("is_exact").alias("is_exact")
        )
        run_concurrently(
            spark,
            lambda: store.replace(posts_with_counts),
            lambda: deliveries.replace(unique_matches),
        )
    return deliveries


def search_index(
    spark: SparkSession, index: str, dictionary: str, word: str
) -> DataFrame:
    """Find indexed posts that contain a word or one of its synonyms, and flag exact matches."""
    synonyms = (
        layouts.DICTIONARY.at(spark, dictionary)
        .require()
        .read()
        .filter(F.col("word") == word)
    )
    terms = get_body_terms(
        spark.sql("SELECT :word AS body", {"word": word}), synonyms
    ).drop("body")
    postings = layouts.INDEX.at(spark, index).require().read()
    lookup_terms = [row.term for row in terms.take(_MAX_LOOKUP_TERMS + 1)]
    if len(lookup_terms) <= _MAX_LOOKUP_TERMS:
        hits = postings.filter(F.col("term").isin(lookup_terms))
    else:
        hits = fan_out_join(postings, terms, ["term"])
    return hits.groupBy("id").agg(
        F.bool_or(F.col("term") == word).alias("is_exact"),
        F.sum("occurrences").alias("occurrences"),
    )
