"""Current and historical query subscriptions. A query's id is also the name of its delivery channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.timeline import collapse_state_runs

SUBSCRIPTION_KEY = ["subscriber", "query_id"]


def build_registration_requests(events: DataFrame) -> DataFrame:
    """Build a ``term:term`` message for each subscribe request, so that followers share one query."""
    return events.filter("action = 'subscribe' AND query_id IS NOT NULL").selectExpr(
        "seq", "sent_at", "concat(query_id, ':', query_id) AS payload"
    )


def choices(events: DataFrame) -> DataFrame:
    """Return events with a non-null subscriber and query, replacing ``action`` with a ``follows`` flag."""
    return events.filter("subscriber IS NOT NULL AND query_id IS NOT NULL").selectExpr(
        *SUBSCRIPTION_KEY, "seq", "sent_at", "action = 'subscribe' AS follows"
    )


def last_choices(choices: DataFrame) -> DataFrame:
    """Return ``follows`` and ``seq`` from the latest event for each subscriber and query."""
    return choices.groupBy(*SUBSCRIPTION_KEY).agg(
        F.max("seq").alias("seq"), F.max_by("follows", "seq").alias("follows")
    )


def get_current_followers(events: DataFrame) -> DataFrame:
    """Return the ``subscriber`` and ``query_id`` of each subscription active at the end of the log."""
    return last_choices(choices(events)).filter("follows").select(*SUBSCRIPTION_KEY)


def build_subscription_periods(choices: DataFrame) -> DataFrame:
    """Return each subscription's numbered active periods, from ``valid_from`` to ``valid_to``."""
    # Subscribed and unsubscribed runs alternate, so every second run is an active period.
    return (
        collapse_state_runs(choices, SUBSCRIPTION_KEY, ["follows"])
        .filter("follows")
        .selectExpr(
            *SUBSCRIPTION_KEY,
            "int((run_no + 1) DIV 2) AS period_no",
            "valid_from",
            "valid_to",
        )
    )


def with_audience_stats(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Add each query's ``followers`` count, ``last_event_at`` and ``state``.

    The state is ``followed`` if the query has active subscribers, ``retired`` if they have all
    unsubscribed, and ``never_followed`` otherwise.
    """
    query_stats = (
        choices(events)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.max_by("follows", "seq").alias("follows"),
            F.bool_or("follows").alias("ever_followed"),
            F.max("sent_at").alias("last_event_at"),
        )
        .groupBy("query_id")
        .agg(
            F.count_if("follows").alias("followers"),
            F.bool_or("ever_followed").alias("ever_followed"),
            F.max("last_event_at").alias("last_event_at"),
        )
    )
    return registry.join(query_stats, "query_id", "left").selectExpr(
        *registry.columns,
        "coalesce(followers, 0) AS followers",
        """CASE WHEN followers > 0 THEN 'followed'
                WHEN ever_followed THEN 'retired' ELSE 'never_followed' END AS state""",
        "last_event_at",
    )
