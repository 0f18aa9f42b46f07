"""Bulk updates to the query registry. Safe to run concurrently with the registration stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.operators.registry import (
    build_exact_queries,
    detect_stale_queries,
    explode_term_changes,
)
from nearsay.operators.subscriptions import with_audience_stats
from nearsay.sources import schemas
from nearsay.sources.scratch import materialize
from nearsay.sources.store import Table


def register_dictionary_words(
    spark: SparkSession, dictionary: str, registry: str
) -> Table:
    """Register an exact-match query, without synonym expansion, for every dictionary word."""
    queries = build_exact_queries(
        layouts.DICTIONARY.at(spark, dictionary).require().read()
    )
    table = layouts.REGISTRY.at(spark, registry)
    return _upsert_query_terms(table, table.read(), queries)


def refresh_queries(spark: SparkSession, dictionary: str, registry: str) -> DataFrame:
    """Re-expand the stored queries with the current dictionary and return the changed terms."""
    table = layouts.REGISTRY.at(spark, registry).require()
    stored_queries = table.read()
    synonyms = layouts.DICTIONARY.at(spark, dictionary).require().read()
    stale_queries = materialize(detect_stale_queries(stored_queries, synonyms))
    _upsert_query_terms(table, stored_queries, stale_queries)
    return explode_term_changes(stale_queries)


def retire_queries(spark: SparkSession, requests: str, registry: str) -> DataFrame:
    """Remove queries whose subscribers have all unsubscribed, and return audience stats for every query."""
    table = layouts.REGISTRY.at(spark, registry).require()
    events = spark.read.schema(schemas.SUBSCRIPTION_EVENTS).parquet(requests)
    queries = None

    def drop_retired(stored_queries: DataFrame) -> DataFrame:
        nonlocal queries
        queries = materialize(with_audience_stats(stored_queries, events))
        return queries.filter("state <> 'retired'")

    table.rewrite(drop_retired)
    return queries.select("query_id", "followers", "state", "last_event_at")


def _upsert_query_terms(
    registry: Table, stored_queries: DataFrame, updates: DataFrame
) -> Table:
    """Upsert queries with their existing ``seq`` so that later messages still take precedence."""
    return registry.append(
        updates.join(stored_queries.select("query_id", "seq"), "query_id", "left")
    )
