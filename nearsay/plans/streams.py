"""Plans that run a streaming job over all available input and return its stored output.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.jobs.registry import register_dictionary_words
from nearsay.operators.registry import explode_registry_entries
from nearsay.operators.subscriptions import choices, last_choices
from nearsay.plans.starting_state import init_output_dictionary, init_output_registry
from nearsay.session import run_concurrently
from nearsay.sources import schemas
from nearsay.sources.inputs import input_path, read_input
from nearsay.sources.scratch import new_scratch_path
from nearsay.streaming import activity, delivery, feed, registration, service, upkeep


def stream_region_feed_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward raw English statuses from the feed's region to the ``topic`` directory."""
    output = output or new_scratch_path(spark)
    feed.start_region_feed(
        spark,
        feed=input_path(data_dir, "status_messages"),
        topic=f"{output}/topic",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(f"{output}/topic")


def stream_topic_record_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the post topic's record counts and offset ranges per partition and hour in ``flow``.

    Also writes micro-batch sizes to ``batches``.
    """
    output = output or new_scratch_path(spark)
    feed.start_topic_monitor(
        spark,
        topic=input_path(data_dir, "status_messages"),
        flow=f"{output}/flow",
        batches=f"{output}/batches",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return layouts.TOPIC_FLOW.at(spark, f"{output}/flow").read()


def stream_subscription_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a registration message to the ``topic`` directory for each subscribe request."""
    output = output or new_scratch_path(spark)
    registration.start_subscription_requests(
        spark,
        requests=input_path(data_dir, "subscription_events"),
        topic=f"{output}/topic",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(f"{output}/topic")


def stream_subscription_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain subscription state in ``subscriptions`` and return the active subscriptions."""
    output = output or new_scratch_path(spark)
    registration.start_subscription_state(
        spark,
        requests=input_path(data_dir, "subscription_events"),
        subscriptions=f"{output}/subscriptions",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    subscriptions = layouts.SUBSCRIPTIONS.at(spark, f"{output}/subscriptions").read()
    return subscriptions.filter("follows").drop("follows")


def stream_register_queries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand incoming registrations, upsert them into ``registry`` and return its entries.

    Also writes ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    registry_path = init_output_registry(spark, data_dir, output)
    registration.start_registration(
        spark,
        topic=input_path(data_dir, "query_messages"),
        dictionary=input_path(data_dir, "synonym_pairs"),
        registry=registry_path,
        quarantine=f"{output}/quarantine",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return explode_registry_entries(layouts.REGISTRY.at(spark, registry_path).read())


def stream_register_during_bulk_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the registration stream while bulk loading all dictionary words into ``registry``.

    Also writes ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    registry_path = init_output_registry(spark, data_dir, output)
    run_concurrently(
        spark,
        lambda: stream_register_queries(spark, data_dir, output),
        lambda: register_dictionary_words(
            spark, input_path(data_dir, "synonym_pairs"), registry_path
        ),
    )
    return layouts.REGISTRY.at(spark, registry_path).read().drop("seq")


def stream_store_and_deliver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match English statuses against standing queries and write the matches to ``deliveries``.

    Also writes ``store`` and ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    delivery.start_store_and_deliver(
        spark,
        topic=input_path(data_dir, "status_messages"),
        registry=input_path(data_dir, "standing_queries"),
        store=f"{output}/store",
        deliveries=f"{output}/deliveries",
        quarantine=f"{output}/quarantine",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return layouts.DELIVERIES.at(spark, f"{output}/deliveries").read()


def stream_publish_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the text of each delivery to the ``topic`` directory, keyed by query ID.

    Also writes ``store``, ``deliveries`` and ``rejected_posts``.
    """
    output = output or new_scratch_path(spark)
    _, publish_query = delivery.start_match_and_publish(
        spark,
        post_topic=input_path(data_dir, "status_messages"),
        registry=input_path(data_dir, "standing_queries"),
        target_topic=f"{output}/topic",
        output=output,
        checkpoint=f"{output}/checkpoint",
        drain=True,
    )
    publish_query.awaitTermination()
    published = spark.read.schema("key string, payload string").parquet(
        f"{output}/topic"
    )
    return published.withColumnRenamed("key", "query_id")


def stream_deliver_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated ``deliveries``, so a resent status is delivered only once per query."""
    output = output or new_scratch_path(spark)
    _, delivery_query = delivery.start_deliver_once(
        spark,
        topic=input_path(data_dir, "status_messages"),
        registry=input_path(data_dir, "standing_queries"),
        deliveries=f"{output}/deliveries",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    )
    delivery_query.awaitTermination()
    return spark.read.schema(layouts.MATCHED_MESSAGES.schema).parquet(
        f"{output}/deliveries"
    )


def stream_subscriber_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each subscriber's 100 latest posts from their followed queries in ``feeds``."""
    output = output or new_scratch_path(spark)
    subscriptions = layouts.SUBSCRIPTIONS.at(spark, f"{output}/subscriptions")
    subscriptions.replace(
        last_choices(choices(read_input(spark, data_dir, "subscription_events")))
    )
    delivery.start_subscriber_feeds(
        spark,
        statuses=input_path(data_dir, "statuses"),
        registry=input_path(data_dir, "standing_queries"),
        subscriptions=subscriptions.path,
        feed_table=f"{output}/feeds",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return layouts.FEEDS.at(spark, f"{output}/feeds").read().drop("created_at")


def stream_subscribe_to_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``deliveries`` of each status to matching queries' subscribers as of its arrival time.

    Also writes ``registry``, ``subscriptions``, ``store`` and ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    service.start_event_time_service(
        spark,
        requests=input_path(data_dir, "subscription_events"),
        post_topic=input_path(data_dir, "status_messages"),
        dictionary=input_path(data_dir, "synonym_pairs"),
        output=output,
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    deliveries = layouts.ROUTED_MESSAGES.at(spark, f"{output}/deliveries").read()
    return deliveries.select("seq", "query_id", "subscriber", "id")


def stream_dictionary_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the first and last load time of each pair from the synonym files in ``loads``.

    Also merges the pairs into ``dictionary`` and writes ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    upkeep.start_dictionary_loads(
        spark,
        lines=input_path(data_dir, "synonym_lines"),
        dictionary=init_output_dictionary(spark, data_dir, output),
        loads=f"{output}/loads",
        quarantine=f"{output}/quarantine",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return layouts.DICTIONARY_LOADS.at(spark, f"{output}/loads").read()


def stream_index_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add all posts to ``index`` and return the per-term ``statistics``."""
    output = output or new_scratch_path(spark)
    upkeep.start_index_updates(
        spark,
        statuses=input_path(data_dir, "statuses"),
        index=f"{output}/index",
        statistics=f"{output}/statistics",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return layouts.TERM_STATISTICS.at(spark, f"{output}/statistics").read()


def stream_match_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track total and synonym-only match counts per query and one-hour sliding window in ``rates``."""
    output = output or new_scratch_path(spark)
    activity.start_match_rates(
        spark,
        statuses=input_path(data_dir, "statuses"),
        registry=input_path(data_dir, "standing_queries"),
        rates=f"{output}/rates",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return layouts.MATCH_RATES.at(spark, f"{output}/rates").read()


def stream_trending_queries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each hour's top ten queries by increase in match count in ``trends``."""
    output = output or new_scratch_path(spark)
    activity.start_trending_queries(
        spark,
        statuses=input_path(data_dir, "statuses"),
        registry=input_path(data_dir, "standing_queries"),
        hourly_counts=f"{output}/hourly_counts",
        trends=f"{output}/trends",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    trends = layouts.TRENDS.at(spark, f"{output}/trends").read()
    return trends.select("hour_start", F.inline("leaders"))


def stream_match_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect ``bursts``: per-query sessions of five or more matches with gaps of at most ten minutes."""
    output = output or new_scratch_path(spark)
    activity.start_match_bursts(
        spark,
        statuses=input_path(data_dir, "statuses"),
        registry=input_path(data_dir, "standing_queries"),
        runs=f"{output}/runs",
        bursts=f"{output}/bursts",
        checkpoint=f"{output}/checkpoint",
        drain=True,
    ).awaitTermination()
    return layouts.MATCH_RUNS.at(spark, f"{output}/bursts").read()
