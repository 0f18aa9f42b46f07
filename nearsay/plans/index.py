"""Plans for indexing archived posts and computing vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.functions.text import TOKEN_PATTERN
from nearsay.functions.word_boundaries import WORD_PATTERN
from nearsay.operators import index
from nearsay.operators.cooccurrence import related_terms
from nearsay.operators.statuses import get_searchable_posts, estimate_text_partitions
from nearsay.sources.inputs import read_input, read_inputs
from nearsay.sources.scratch import new_scratch_path


def build_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted index with each term's frequency and first position per post.

    Writes ``index``, sorted by term so that a lookup reads few files.
    """
    return _write_index(spark, data_dir, output, TOKEN_PATTERN)


def unicode_boundary_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted index, tokenizing on Unicode word boundaries to support all scripts.

    Writes ``index``, sorted by term.
    """
    return _write_index(spark, data_dir, output, WORD_PATTERN)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tokens by document frequency and report whether each is in the model vocabulary."""
    statuses, vectors = read_inputs(spark, data_dir, "statuses", "word_vectors")
    return index.build_ranked_vocabulary(
        get_searchable_posts(statuses, tasks=estimate_text_partitions(statuses)),
        vectors,
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: tokens that occur in at least 0.5% of posts."""
    return index.find_frequent_terms(
        get_searchable_posts(read_input(spark, data_dir, "statuses"))
    )


def cooccurring_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's top ten co-occurring terms by PMI, as related search suggestions."""
    return related_terms(get_searchable_posts(read_input(spark, data_dir, "statuses")))


def _write_index(
    spark: SparkSession, data_dir: str, output: str | None, pattern: str
) -> DataFrame:
    statuses = read_input(spark, data_dir, "statuses")
    num_partitions = estimate_text_partitions(statuses)
    entries = index.index_entries(
        get_searchable_posts(statuses, tasks=num_partitions), pattern
    )
    return (
        layouts.INDEX.at(spark, f"{output or new_scratch_path(spark)}/index")
        .replace(entries, num_partitions)
        .read()
    )
