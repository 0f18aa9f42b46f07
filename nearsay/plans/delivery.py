"""Plans that replay the archive to route matches to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.operators import delivery
from nearsay.operators.registry import get_valid_registrations
from nearsay.operators.statuses import get_searchable_posts
from nearsay.operators.subscriptions import (
    choices,
    get_current_followers,
    build_subscription_periods,
)
from nearsay.sources.inputs import read_input, read_inputs
from nearsay.sources.scratch import new_scratch_path


def matches_grouped_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group matching post ids by query and hour."""
    statuses, queries = read_inputs(spark, data_dir, "statuses", "standing_queries")
    return delivery.build_hourly_bundles(
        get_searchable_posts(statuses, "created_at"), queries
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten registered and first ten matched query ids for each hour."""
    statuses, messages, queries = read_inputs(
        spark, data_dir, "statuses", "query_messages", "standing_queries"
    )
    posts = get_searchable_posts(statuses, "created_at")
    return delivery.build_hourly_preview(
        posts, get_valid_registrations(messages), queries
    )


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription periods for each subscriber and query."""
    periods = build_subscription_periods(
        choices(read_input(spark, data_dir, "subscription_events"))
    )
    return periods.withColumnsRenamed(
        {"valid_from": "started_at", "valid_to": "ended_at"}
    )


def route_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each match to everyone subscribed to its query when the post was created.

    Writes ``deliveries``, sorted by subscriber.
    """
    posts, queries, events = _read_posts_queries_and_events(spark, data_dir)
    table = layouts.ROUTED_POSTS.at(
        spark, f"{output or new_scratch_path(spark)}/deliveries"
    )
    return table.replace(
        delivery.route_to_subscribers(
            posts, queries, build_subscription_periods(choices(events))
        )
    ).read()


def unheard_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each query's matches that were published while it had no subscribers."""
    posts, queries, events = _read_posts_queries_and_events(spark, data_dir)
    return delivery.compute_audience_stats(
        posts, queries, build_subscription_periods(choices(events))
    )


def subscriber_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count, distinct post count and top query per subscriber and day."""
    posts, queries, events = _read_posts_queries_and_events(spark, data_dir)
    return delivery.daily_digest(posts, queries, get_current_followers(events))


def _read_posts_queries_and_events(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    statuses, *other_inputs = read_inputs(
        spark, data_dir, "statuses", "standing_queries", "subscription_events"
    )
    return [get_searchable_posts(statuses, "created_at"), *other_inputs]
