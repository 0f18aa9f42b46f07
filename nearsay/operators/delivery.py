"""Delivery of matched posts to query subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearsay.functions.clock import utc_date, utc_hour
from nearsay.functions.text import TOKEN_PATTERN
from nearsay.operators.joins import fan_out_join, interval_join, skew_join
from nearsay.operators.matching import match, find_term_hits
from nearsay.operators.ranking import top_k
from nearsay.operators.registry import explode_query_terms
from nearsay.operators.timeline import with_running_total
from nearsay.sources.scratch import materialize, materialize_as_table

FEED_LENGTH = 100
PREVIEW_LENGTH = 10


def fan_out_to_queries(
    documents: DataFrame, registry: DataFrame, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return one row per document and matching ``query_id``, which is null for unmatched documents.

    ``copy_no`` numbers each document's rows from 1, and ``matched_queries`` is its match count.
    Joining on a surrogate row id shuffles the text at most once and avoids a hot key when a status
    is heavily duplicated. ``documents`` must come from a cached or stored table.
    """
    messages = documents.withColumn("message", F.monotonically_increasing_id())
    matches = match(messages.select("message", "text"), registry, pattern)
    message_window = Window.partitionBy("message").orderBy("query_id")
    unbounded_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return messages.join(matches, "message", "left").select(
        *documents.columns,
        "query_id",
        F.row_number().over(message_window).alias("copy_no"),
        F.count("query_id").over(unbounded_window).alias("matched_queries"),
    )


def build_hourly_bundles(posts: DataFrame, registry: DataFrame) -> DataFrame:
    """Collect the sorted ids of matched posts per query and hour.

    A bundle is one row, so it must fit in memory. The delivery jobs write flat rows instead.
    """
    return (
        match(posts, registry)
        .groupBy("query_id", utc_hour("created_at").alias("batch_start"))
        .agg(
            F.sort_array(F.collect_list("id")).alias("post_ids"),
            F.count("*").alias("posts"),
        )
    )


def build_hourly_preview(
    posts: DataFrame,
    registrations: DataFrame,
    registry: DataFrame,
    length: int = PREVIEW_LENGTH,
) -> DataFrame:
    """Return the first ``length`` query ids, in id order, per hour and activity (registered or matched)."""
    # Prune before matching: only a term's first `length` queries can reach the preview through it.
    top_query_terms = top_k(
        explode_query_terms(registry), ["term"], ["query_id"], length, "place"
    ).drop("place")
    matched = find_term_hits(posts, top_query_terms).select(
        F.lit("matched").alias("activity"),
        utc_hour("created_at").alias("batch_start"),
        "query_id",
    )
    registered = registrations.select(
        F.lit("registered"), utc_hour("sent_at"), "query_id"
    )
    batch_keys = ["activity", "batch_start"]
    preview = top_k(
        matched.union(registered).distinct(),
        batch_keys,
        ["query_id"],
        length,
        "entry_no",
    )
    return preview.select(*batch_keys, "entry_no", "query_id")


def route_to_subscribers(
    posts: DataFrame, registry: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return one row per match and ``subscriber`` who followed its query when the post was created."""
    periods = materialize(periods.drop("period_no"))
    routed = interval_join(
        match(posts, _filter_followed_queries(registry, periods)),
        periods,
        ["query_id"],
        "created_at",
    )
    return routed.select("subscriber", "query_id", "id", "created_at")


def newest_matches(
    posts: DataFrame, registry: DataFrame, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return each query's latest matches with their ``text``. Older matches cannot appear in a feed.

    Duplicate posts count once.
    """
    latest_matches = latest_matches_per_query(match(posts, registry, pattern))
    return skew_join(latest_matches, posts.select("id", "text").distinct(), ["id"])


def latest_matches_per_query(matches: DataFrame) -> DataFrame:
    return top_k(matches, ["query_id"], _newest_first(), FEED_LENGTH, "place").drop(
        "place"
    )


def feeds(latest_matches: DataFrame, followers: DataFrame) -> DataFrame:
    """Build each subscriber's feed from the :func:`newest_matches` of the queries they follow."""
    return latest_feed_entries(fan_out_join(latest_matches, followers, ["query_id"]))


def latest_feed_entries(entries: DataFrame) -> DataFrame:
    """Keep each subscriber's latest ``FEED_LENGTH`` entries, numbered newest first as ``entry_no``."""
    return top_k(
        entries, ["subscriber"], [*_newest_first(), "query_id"], FEED_LENGTH, "entry_no"
    )


def compute_audience_stats(
    posts: DataFrame, registry: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count matches, matches with no active subscriber, and deliveries per query.

    Audience size is a running total of subscribes and unsubscribes, which avoids a row per delivery.
    """
    subscription_deltas = periods.selectExpr(
        "query_id",
        "stack(2, valid_from, 1, valid_to, -1) AS (at, joined)",
        "0 AS posts",
    ).filter("at IS NOT NULL")
    matches = match(posts, registry).selectExpr("query_id", "created_at", "0", "1")
    timeline = materialize(
        subscription_deltas.union(matches)
        .groupBy("query_id", "at")
        .agg(F.sum("joined").alias("joined"), F.sum("posts").alias("posts"))
    )
    totals = (
        with_running_total(timeline, ["query_id"], "at", "joined", "audience")
        .groupBy("query_id")
        .agg(
            F.expr("sum(posts) AS matched_posts"),
            F.expr("sum(if(audience = 0, posts, 0)) AS unheard_posts"),
            F.expr("sum(posts * audience) AS deliveries"),
        )
    )
    return registry.select("query_id").join(totals, "query_id", "left").fillna(0)


def daily_digest(
    posts: DataFrame, registry: DataFrame, followers: DataFrame
) -> DataFrame:
    """Summarize deliveries, distinct posts and queries, and the top query per subscriber and day.

    All metrics except distinct posts derive from daily counts per query. Distinct posts are the top
    query's posts plus those matched only by other queries, so the top query is never fanned out.
    """
    subscriber_day_keys = ["subscriber", "post_date"]
    query_day_keys = ["query_id", "post_date"]
    followers = materialize(followers)
    dated_posts = posts.select("id", "text", utc_date("created_at").alias("post_date"))
    matches = materialize_as_table(
        match(dated_posts, _filter_followed_queries(registry, followers))
    )
    delivery_counts = fan_out_join(
        matches.groupBy(*query_day_keys).count(), followers, ["query_id"]
    )
    digest = materialize_as_table(
        delivery_counts.groupBy(*subscriber_day_keys).agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("queries"),
            F.max("count").alias("top_posts"),
            F.expr("min_by(query_id, struct(-count, query_id)) AS top_query"),
        )
    )
    with_top_query = skew_join(
        delivery_counts.drop("count"),
        digest.select(*subscriber_day_keys, "top_query"),
        subscriber_day_keys,
    )
    other_query_matches = fan_out_join(
        matches,
        materialize(with_top_query.filter("query_id <> top_query")),
        query_day_keys,
    )
    top_query_matches = matches.selectExpr("query_id AS top_query", "id")
    added_post_counts = (
        skew_join(
            other_query_matches, top_query_matches, ["top_query", "id"], "left_anti"
        )
        .groupBy(*subscriber_day_keys)
        .agg(F.count_distinct("id").alias("added_posts"))
    )
    return digest.join(added_post_counts, subscriber_day_keys, "left").selectExpr(
        *subscriber_day_keys,
        "deliveries",
        "top_posts + coalesce(added_posts, 0) AS posts",
        "queries",
        "top_query",
    )


def _filter_followed_queries(registry: DataFrame, followers: DataFrame) -> DataFrame:
    return registry.join(
        followers.select("query_id").distinct(), "query_id", "left_semi"
    )


def _newest_first() -> list[Column]:
    return [F.desc("created_at"), F.desc("id")]
