"""The registry of standing queries: one row per ``query_id`` with its list of ``terms``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import tokens
from nearsay.operators.expansion import expand
from nearsay.operators.joins import fan_out_join, skew_join
from nearsay.operators.lines import accepted, parse_query_messages
from nearsay.operators.ranking import latest_per_key
from nearsay.operators.timeline import collapse_state_runs
from nearsay.sources.scratch import materialize

_DISTINCT_TERMS = "array_distinct(array_compact(terms))"


def get_valid_registrations(messages: DataFrame) -> DataFrame:
    """Return the valid messages from the registration topic, with ``query_id`` and ``body``."""
    return accepted(parse_query_messages(messages)).drop("payload")


def get_current_registrations(messages: DataFrame) -> DataFrame:
    """Return the ``query_id``, ``seq`` and ``body`` of each query's latest valid message."""
    return latest_per_key(
        get_valid_registrations(messages).select("query_id", "seq", "body"),
        ["query_id"],
        ["seq"],
    )


def explode_query_terms(registry: DataFrame, mark_body: bool = False) -> DataFrame:
    """Return one row per query and distinct ``term``, with an ``is_body`` flag if ``mark_body`` is set."""
    # Extract the body before exploding to avoid copying the whole array into every row.
    queries = registry.selectExpr("query_id", "get(terms, 0) AS body", "terms")
    terms = queries.selectExpr(
        "query_id", "body", f"explode({_DISTINCT_TERMS}) AS term"
    )
    return terms.selectExpr(
        "query_id", "term", *(["term <=> body AS is_body"] if mark_body else [])
    )


def with_body(registry: DataFrame) -> DataFrame:
    """Add each query's first term as ``body``, dropping queries where it is null or empty."""
    return registry.withColumn("body", F.get("terms", 0)).filter("body <> ''")


def build_exact_queries(dictionary: DataFrame) -> DataFrame:
    """Build one unexpanded query per dictionary word, using the word as its id."""
    return (
        dictionary.select("word")
        .distinct()
        .selectExpr("word AS query_id", "array(word) AS terms")
    )


def explode_registry_entries(registry: DataFrame) -> DataFrame:
    """Return one row per stored ``terms`` entry, with its 1-based position as ``term_no``."""
    entries = registry.select("query_id", F.posexplode("terms").alias("offset", "term"))
    return entries.selectExpr("query_id", "offset + 1 AS term_no", "term")


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build each query's version history (SCD Type 2), with a body and validity interval per version."""
    return collapse_state_runs(
        get_valid_registrations(messages), ["query_id"], ["body"]
    ).selectExpr(
        "query_id",
        "int(run_no) AS version_no",
        "body",
        "events AS messages",
        "valid_from",
        "valid_to",
    )


def detect_stale_queries(registry: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return queries whose expansion has changed, with the new ``terms`` and those ``added`` and ``removed``."""
    stored = with_body(registry).selectExpr(
        "query_id", "body", "array_compact(terms) AS stored"
    )
    return (
        expand(stored, dictionary)
        .selectExpr(
            "query_id",
            "terms",
            "array_except(terms, stored) AS added",
            "array_except(stored, terms) AS removed",
        )
        .filter("size(added) + size(removed) > 0")
    )


def explode_term_changes(stale_queries: DataFrame) -> DataFrame:
    """Return one row per stale query and added or removed term."""
    changes = stale_queries.unpivot(
        "query_id", ["added", "removed"], "change", "changed"
    )
    return changes.select("query_id", F.explode("changed").alias("term"), "change")


def find_equivalence_groups(registry: DataFrame) -> DataFrame:
    """Group queries by term set, and return each query with its group's minimum id and size."""
    term_sets = registry.selectExpr(
        "query_id", f"sort_array({_DISTINCT_TERMS}) AS term_set"
    )
    groups = term_sets.groupBy("term_set").agg(
        F.min("query_id").alias("canonical_id"), F.count("*").alias("group_size")
    )
    return skew_join(term_sets, groups, ["term_set"]).selectExpr(
        "query_id", "canonical_id", "group_size", "size(term_set) AS distinct_terms"
    )


def run_per_distinct_term_list(
    registry: DataFrame, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``report_fn`` on queries deduplicated by term list, then join the results back to all queries.

    The report's rows for a ``query_id`` must depend only on that query's terms. Deduplicating avoids
    matching a popular search once for every client that registered it.
    """
    canonical_queries = materialize(
        registry.groupBy("terms").agg(F.min("query_id").alias("query_id"))
    )
    members = skew_join(
        registry.selectExpr("terms", "query_id AS member"), canonical_queries, ["terms"]
    )
    results = report_fn(canonical_queries)
    member_results = fan_out_join(results, members.drop("terms"), ["query_id"])
    return member_results.withColumn("query_id", F.col("member")).select(
        results.columns
    )


def detect_unmatchable_terms(registry: DataFrame) -> DataFrame:
    """Return terms that can never match a token, with the reason and whether the whole query is unmatchable."""

    def validate_term(term: Column) -> Column:
        term_tokens = tokens(term)
        reason = (
            F.when(term_tokens == F.array(term), None)
            .when(F.size(term_tokens) == 0, "no_token")
            .when(F.size(term_tokens) > 1, "several_tokens")
            .when(term_tokens == F.array(F.lower(term)), "upper_case")
            .otherwise("stray_characters")
        )
        return F.struct(term.alias("term"), reason.alias("reason"))

    return (
        registry.select(
            "query_id",
            F.transform(F.expr(_DISTINCT_TERMS), validate_term).alias("checked"),
        )
        .withColumn(
            "query_is_dead",
            F.expr("forall(checked, entry -> entry.reason IS NOT NULL)"),
        )
        .select("query_id", F.inline_outer("checked"), "query_is_dead")
        .filter("reason IS NOT NULL")
    )
