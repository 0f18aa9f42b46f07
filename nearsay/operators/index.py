"""Inverted index and term statistics for posts.

``posts`` always has one row per post, with a ``text`` column. Its other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import TOKEN_PATTERN, tokens
from nearsay.operators.ranking import number_rows


def build_postings(posts: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Return one row per post and distinct token, as ``term``."""
    terms = F.explode(F.array_distinct(tokens("text", pattern)))
    return posts.withColumn("term", terms).drop("text")


def index_entries(posts: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Build postings with each token's ``occurrences`` in the post and its 1-based ``first_position``.

    Tokens are sorted and run-length encoded within each row, so a task holds one post at a time.
    """
    passthrough_cols = [name for name in posts.columns if name != "text"]
    sorted_tokens_sql = (
        "sort_array(transform(_tokens, (term, i) -> struct(term, i + 1 AS position)))"
    )
    run_starts_sql = "array_compact(transform(_sorted, (t, i) -> if(t.term = get(_sorted, i - 1).term, NULL, i)))"
    entries_sql = """transform(_starts, (start, run) -> struct(
        _sorted[start].term AS term,
        coalesce(get(_starts, run + 1), size(_sorted)) - start AS occurrences,
        _sorted[start].position AS first_position
    ))"""
    # Without ``outer``, Spark may add a filter for empty arrays that tokenizes each text again.
    return (
        posts.select(*passthrough_cols, tokens("text", pattern).alias("_tokens"))
        .withColumn("_sorted", F.expr(sorted_tokens_sql))
        .withColumn("_starts", F.expr(run_starts_sql))
        .select(*passthrough_cols, F.inline_outer(F.expr(entries_sql)))
        .filter("term IS NOT NULL")
        .select("term", *passthrough_cols, "occurrences", "first_position")
    )


def count_posts_per_term(posts: DataFrame) -> DataFrame:
    """Count the ``posts`` containing each ``term`` (its document frequency)."""
    return build_postings(posts).groupBy("term").agg(F.count("*").alias("posts"))


def post_count(posts: DataFrame) -> Column:
    """Return the number of posts as a scalar subquery."""
    return posts.select(F.count("*")).scalar()


def find_frequent_terms(
    posts: DataFrame, min_post_fraction: float = 0.005
) -> DataFrame:
    """Return the terms that appear in at least ``min_post_fraction`` of the posts.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    return count_posts_per_term(posts).filter(
        F.try_divide("posts", post_count(posts)) >= min_post_fraction
    )


def build_ranked_vocabulary(posts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rank all terms from 0 by descending post count, and add their ``coverage`` in the word model."""
    term_counts = (
        index_entries(posts)
        .groupBy("term")
        .agg(F.count("*").alias("posts"), F.sum("occurrences").alias("occurrences"))
    )
    model_coverage = vectors.groupBy(F.lower("word").alias("term")).agg(
        F.expr("if(bool_or(word = lower(word)), 'exact', 'other_case') AS coverage")
    )
    vocabulary = term_counts.join(model_coverage, "term", "left").fillna(
        "missing", "coverage"
    )
    return number_rows(vocabulary, [F.desc("posts"), "term"], "term_rank").select(
        "term", "posts", "occurrences", "term_rank", "coverage"
    )
