"""Reports on the effectiveness and cost of standing queries and synonym expansion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nearsay.operators import match_profile, overlap, recall
from nearsay.operators.dictionary import parse_file_pairs
from nearsay.operators.registry import (
    get_current_registrations,
    run_per_distinct_term_list,
)
from nearsay.operators.statuses import get_searchable_posts
from nearsay.sources.inputs import read_inputs


def expansion_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current query's match count with and without synonym expansion."""
    statuses, messages, pairs = read_inputs(
        spark, data_dir, "statuses", "query_messages", "synonym_pairs"
    )
    return recall.compute_expansion_gain(
        get_searchable_posts(statuses), get_current_registrations(messages), pairs
    )


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search terms with no effective synonyms, and why, to show where new entries are needed."""
    statuses, messages, pairs = read_inputs(
        spark, data_dir, "statuses", "query_messages", "synonym_pairs"
    )
    return recall.find_unexpanded_bodies(
        get_searchable_posts(statuses), get_current_registrations(messages), pairs
    )


def dictionary_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the terms and matches that queries would gain from loading the pending synonym files."""
    statuses, queries, pairs, lines = read_inputs(
        spark,
        data_dir,
        "statuses",
        "standing_queries",
        "synonym_pairs",
        "synonym_lines",
    )
    return recall.compute_load_impact(
        get_searchable_posts(statuses), queries, pairs, parse_file_pairs(lines)
    )


def superstring_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts missed per word because expansion drops synonyms that contain the word."""
    statuses, pairs = read_inputs(spark, data_dir, "statuses", "synonym_pairs")
    return recall.compute_superstring_loss(get_searchable_posts(statuses), pairs)


def synonym_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching posts per query and term, and how many match only that term."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return run_per_distinct_term_list(
        queries, partial(recall.term_contribution, get_searchable_posts(statuses))
    )


def approx_expansion_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many posts an expanded search for each dictionary word would match."""
    statuses, pairs = read_inputs(spark, data_dir, "statuses", "synonym_pairs")
    return recall.estimate_match_volume(get_searchable_posts(statuses), pairs)


def overlapping_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query pairs whose matched posts have a Jaccard similarity of at least 0.5."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return overlap.find_overlapping_query_pairs(get_searchable_posts(statuses), queries)


def term_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered term's share of the total matching workload."""
    return match_profile.compute_term_fanout(
        *read_inputs(spark, data_dir, "statuses", "standing_queries")
    )


def region_filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each query's matches inside the feed's region, outside it, and without a location."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return run_per_distinct_term_list(
        queries, partial(match_profile.region_coverage, statuses)
    )


def match_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each query's matches into one-degree grid cells."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return run_per_distinct_term_list(
        queries, partial(match_profile.map_cells, statuses)
    )


def top_hashtags_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent hashtags in each query's matches."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return run_per_distinct_term_list(
        queries, partial(match_profile.top_hashtags, statuses)
    )


def approx_query_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors in each query's matches, per day and overall."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return run_per_distinct_term_list(
        queries, partial(match_profile.author_reach, statuses)
    )
