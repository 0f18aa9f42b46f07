"""Jobs that match incoming posts against the registry and deliver them.

Each job reloads the registry for every batch, so registry changes take effect from the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearsay import layouts
from nearsay.functions.word_boundaries import token_pattern
from nearsay.operators.delivery import fan_out_to_queries, feeds, newest_matches
from nearsay.operators.lines import rejected
from nearsay.operators.matching import match
from nearsay.operators.statuses import (
    LANGUAGE,
    decode,
    to_documents,
    filter_by_language,
)
from nearsay.session import run_concurrently
from nearsay.sources import schemas
from nearsay.sources.scratch import cached, materialize
from nearsay.sources.topics import Topic, open_topic
from nearsay.streaming.matching import read_candidate_queries
from nearsay.streaming.runner import (
    POST_INTERVAL,
    for_each_batch,
    read_post_stream,
    start,
)


def start_store_and_deliver(
    spark: SparkSession,
    topic: Topic | str,
    registry: str,
    store: str,
    deliveries: str,
    quarantine: str,
    checkpoint: str,
    lang: str = LANGUAGE,
    unicode_words: bool = False,
    drain: bool = False,
    interval: str = POST_INTERVAL,
) -> StreamingQuery:
    """Store every status in the given language and deliver it to each matching standing query.

    With ``unicode_words``, text is tokenized on Unicode word boundaries instead of the simple pattern.
    """
    pattern = token_pattern(unicode_words)
    registry_table = layouts.REGISTRY.at(spark, registry)
    documents_table = layouts.DOCUMENTS.at(spark, store)
    deliveries_table = layouts.DELIVERIES.at(spark, deliveries)
    quarantine_table = layouts.QUARANTINE.at(spark, quarantine)

    def process_batch(decoded: DataFrame, label: str) -> None:
        posts = to_documents(decoded, lang=lang)
        with cached(
            fan_out_to_queries(
                posts, read_candidate_queries(posts, registry_table, pattern), pattern
            )
        ) as fanned_out:
            run_concurrently(
                spark,
                lambda: documents_table.append(fanned_out.filter("copy_no = 1"), label),
                lambda: deliveries_table.append(
                    fanned_out.filter("query_id IS NOT NULL"), label
                ),
                lambda: quarantine_table.append(
                    rejected(decoded, "status_messages"), label
                ),
            )

    decoded = decode(open_topic(topic).read_stream(spark, schemas.MESSAGES))
    return for_each_batch(decoded, process_batch, checkpoint, drain, interval)


def start_deliver_once(
    spark: SparkSession,
    topic: Topic | str,
    registry: str,
    deliveries: str,
    checkpoint: str,
    lang: str = LANGUAGE,
    unicode_words: bool = False,
    drain: bool = False,
) -> list[StreamingQuery]:
    """Deliver each status to a query only once, no matter how often or how late it is resent.

    One stream computes matches, and a second deduplicates them by query and status id.
    Seen pairs are kept in streaming state, so no batch has to reread earlier deliveries.
    """
    registry_table = layouts.REGISTRY.at(spark, registry)
    matches_table = layouts.MATCHED_MESSAGES.at(spark, f"{checkpoint}/matches")

    def process_batch(decoded: DataFrame, label: str) -> None:
        posts = decoded.select("seq", "body.id", "body.text")
        pattern = token_pattern(unicode_words)
        matches = match(
            posts, read_candidate_queries(posts, registry_table, pattern), pattern
        )
        matches_table.append(matches.dropDuplicates(["query_id", "id"]), label)

    decoded = decode(
        open_topic(topic).read_stream(spark, schemas.MESSAGES), ["lang", "text"]
    )
    statuses = filter_by_language(decoded, lang).drop("payload", "reason")
    match_stream = for_each_batch(
        statuses, process_batch, f"{checkpoint}/matching", drain
    )
    if drain:
        match_stream.awaitTermination()
    unique_matches = matches_table.follow().dropDuplicates(["query_id", "id"])
    writer = unique_matches.writeStream.format("parquet").option("path", deliveries)
    return [match_stream, start(spark, writer, f"{checkpoint}/delivering", drain)]


def start_publishing(
    spark: SparkSession,
    deliveries: str,
    topic: Topic | str,
    checkpoint: str,
    drain: bool = False,
    interval: str = POST_INTERVAL,
) -> StreamingQuery:
    """Publish the text of each stored delivery to a topic, with its query id as the ``key``.

    Live consumers read this topic. Each append to the deliveries table is published once, when complete.
    """
    deliveries_df = layouts.DELIVERIES.at(spark, deliveries).follow()
    messages = deliveries_df.selectExpr("seq", "query_id AS key", "text AS payload")
    return start(
        spark, open_topic(topic).write_stream(messages), checkpoint, drain, interval
    )


def start_match_and_publish(
    spark: SparkSession,
    post_topic: Topic | str,
    registry: str,
    target_topic: Topic | str,
    output: str,
    checkpoint: str,
    unicode_words: bool = False,
    drain: bool = False,
    interval: str = POST_INTERVAL,
) -> list[StreamingQuery]:
    """Store and match posts from one topic, and publish deliveries to another as they are written.

    ``output`` contains the ``store``, ``deliveries`` and ``rejected_posts`` tables.
    """
    deliveries_path = f"{output}/deliveries"
    delivery_stream = start_store_and_deliver(
        spark,
        post_topic,
        registry,
        store=f"{output}/store",
        deliveries=deliveries_path,
        quarantine=f"{output}/rejected_posts",
        checkpoint=f"{checkpoint}/delivery",
        unicode_words=unicode_words,
        drain=drain,
        interval=interval,
    )
    if drain:
        delivery_stream.awaitTermination()
    publish_stream = start_publishing(
        spark,
        deliveries_path,
        target_topic,
        f"{checkpoint}/publishing",
        drain,
        interval,
    )
    return [delivery_stream, publish_stream]


def start_subscriber_feeds(
    spark: SparkSession,
    statuses: Topic | str,
    registry: str,
    subscriptions: str,
    feed_table: str,
    checkpoint: str,
    unicode_words: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain each subscriber's feed of the latest posts matching the queries they follow.

    Each query's latest matches are stored under the checkpoint directory. At startup, and on the first
    batch after ``subscriptions`` changes, they are used to rebuild the feeds of users who subscribed
    or unsubscribed. All other feeds are updated incrementally with the batch's matches.

    No deduplication state is kept: a resent post is either already in a feed, where it counts once,
    or has been permanently evicted by newer posts.
    """
    pattern = token_pattern(unicode_words)
    registry_table = layouts.REGISTRY.at(spark, registry)
    subscriptions_table = layouts.SUBSCRIPTIONS.at(spark, subscriptions)
    latest_matches_table = layouts.NEWEST_MATCHES.at(
        spark, f"{checkpoint}/newest_matches"
    )
    entries_table, markers_table = layouts.FEEDS.at(
        spark, feed_table
    ), layouts.FEED_MARKS.at(spark, feed_table)
    applied_version = None

    def rebuild_changed_feeds() -> DataFrame:
        """Rebuild feeds whose subscriptions changed, and return the other users' active subscriptions."""
        nonlocal applied_version
        version = subscriptions_table.version()
        followers = (
            subscriptions_table.read()
            .filter("follows")
            .select("subscriber", "query_id")
        )
        if version == applied_version:
            return followers
        current_hashes = followers.groupBy("subscriber").agg(
            F.bit_xor(F.xxhash64("query_id")).alias("id")
        )
        stored_hashes = markers_table.read(
            lambda df: df.filter(markers_table.layout.visible)
        ).selectExpr("subscriber", "id AS was")
        changed = materialize(
            current_hashes.join(stored_hashes, "subscriber", "full")
            .filter("NOT id <=> was")
            .drop("was")
        )
        entries = feeds(
            latest_matches_table.read(),
            followers.join(changed, "subscriber", "left_semi"),
        )
        entries_table.append(entries.unionByName(changed, allowMissingColumns=True))
        applied_version = version
        return followers.join(changed, "subscriber", "left_anti")

    def process_batch(posts: DataFrame, label: str) -> None:
        with cached(
            newest_matches(
                posts, read_candidate_queries(posts, registry_table, pattern), pattern
            )
        ) as batch_matches:
            latest_matches_table.append(batch_matches, label)
            if not (unchanged_followers := rebuild_changed_feeds()).isEmpty():
                entries_table.append(feeds(batch_matches, unchanged_followers), label)

    if latest_matches_table.version():
        rebuild_changed_feeds()
    return for_each_batch(
        read_post_stream(spark, statuses), process_batch, checkpoint, drain
    )
