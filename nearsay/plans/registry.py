"""Maintenance and audit plans for the standing query registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.jobs import registry as jobs
from nearsay.operators import expansion, registry
from nearsay.plans.starting_state import init_output_registry
from nearsay.sources.inputs import input_path, read_input, read_inputs
from nearsay.sources.scratch import new_scratch_path


def register_dictionary_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register every dictionary word as an exact query and return the registry entries.

    Writes ``registry``.
    """
    dictionary_path = input_path(data_dir, "synonym_pairs")
    table = jobs.register_dictionary_words(
        spark, dictionary_path, init_output_registry(spark, data_dir, output)
    )
    return registry.explode_registry_entries(table.read())


def refresh_stale_queries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-expand stored queries with the current dictionary and return the added and removed terms.

    Writes the refreshed ``registry``.
    """
    dictionary_path = input_path(data_dir, "synonym_pairs")
    return jobs.refresh_queries(
        spark, dictionary_path, init_output_registry(spark, data_dir, output)
    )


def retire_unfollowed_queries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove queries whose followers have all unsubscribed.

    Writes the updated ``registry`` and returns each query's follower count and state.
    """
    requests_path = input_path(data_dir, "subscription_events")
    return jobs.retire_queries(
        spark, requests_path, init_output_registry(spark, data_dir, output)
    )


def registry_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each query's version history with validity intervals (SCD Type 2).

    Writes ``history``.
    """
    table = layouts.REGISTRY_HISTORY.at(
        spark, f"{output or new_scratch_path(spark)}/history"
    )
    return table.replace(
        registry.build_version_history(read_input(spark, data_dir, "query_messages"))
    ).read()


def expansion_as_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each registration into terms using the dictionary as of its registration time."""
    messages, pairs, lines = read_inputs(
        spark, data_dir, "query_messages", "synonym_pairs", "synonym_lines"
    )
    return expansion.get_terms_at_registration(
        registry.get_valid_registrations(messages), pairs, lines
    )


def multi_hop_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms reachable from each query within four synonym hops."""
    queries, pairs = read_inputs(spark, data_dir, "standing_queries", "synonym_pairs")
    return expansion.expand_multi_hop(registry.with_body(queries), pairs)


def equivalent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queries with identical term sets, which only need to be matched once."""
    return registry.find_equivalence_groups(
        read_input(spark, data_dir, "standing_queries")
    )


def unmatchable_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered terms that can never match a token, and flag queries with only such terms."""
    return registry.detect_unmatchable_terms(
        read_input(spark, data_dir, "standing_queries")
    )
