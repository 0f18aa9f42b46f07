"""Entry points that run the full service in processing-time or event-time mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearsay import layouts
from nearsay.functions.word_boundaries import token_pattern
from nearsay.operators.index import build_postings
from nearsay.operators.joins import fan_out_join, prepare_interval_join, skew_join
from nearsay.operators.lines import accepted, parse_query_messages, rejected
from nearsay.operators.statuses import decode, to_documents
from nearsay.operators.subscriptions import (
    choices,
    build_subscription_periods,
    build_registration_requests,
)
from nearsay.operators.timeline import collapse_state_runs
from nearsay.session import run_concurrently
from nearsay.sources import schemas
from nearsay.sources.scratch import materialize
from nearsay.sources.store import Table
from nearsay.sources.topics import Topic, open_topic
from nearsay.streaming.delivery import start_match_and_publish
from nearsay.streaming.registration import (
    expand_from_stored_dictionary,
    open_dictionary,
    start_registration,
)
from nearsay.streaming.runner import (
    POST_INTERVAL,
    QUERY_INTERVAL,
    for_each_batch,
    get_time_bounds,
)

# Identifies a query version: the query ID and the hash of its expanded term list.
_VERSION_KEY = ["query_id", "expansion"]


def start_live_service(
    spark: SparkSession,
    query_topic: Topic | str,
    post_topic: Topic | str,
    dictionary: str,
    output: str,
    checkpoint: str,
    unicode_words: bool = False,
    drain: bool = False,
    query_interval: str = QUERY_INTERVAL,
    post_interval: str = POST_INTERVAL,
    target_topic: Topic | str | None = None,
    allow_missing_dictionary: bool = False,
) -> list[StreamingQuery]:
    """Start concurrent registration, matching and publishing streams with a shared registry.

    A new or updated query takes effect from the next micro-batch of posts. ``output`` contains
    the tables ``registry``, ``store``, ``deliveries``, ``rejected_queries`` and ``rejected_posts``.
    Deliveries are published to ``target_topic``, which defaults to the ``{output}/channels`` directory.
    """
    registration_stream = start_registration(
        spark,
        query_topic,
        dictionary,
        registry=f"{output}/registry",
        quarantine=f"{output}/rejected_queries",
        checkpoint=f"{checkpoint}/registration",
        drain=drain,
        interval=query_interval,
        allow_missing_dictionary=allow_missing_dictionary,
    )
    if drain:
        registration_stream.awaitTermination()
    delivery_streams = start_match_and_publish(
        spark,
        post_topic,
        registry=f"{output}/registry",
        target_topic=target_topic or f"{output}/channels",
        output=output,
        checkpoint=checkpoint,
        unicode_words=unicode_words,
        drain=drain,
        interval=post_interval,
    )
    return [registration_stream, *delivery_streams]


def start_event_time_service(
    spark: SparkSession,
    requests: Topic | str,
    post_topic: Topic | str,
    dictionary: str,
    output: str,
    checkpoint: str,
    unicode_words: bool = False,
    drain: bool = False,
    allow_missing_dictionary: bool = False,
) -> StreamingQuery:
    """Register subscribed queries and deliver each status to the subscribers as of its arrival time.

    Results depend only on the event timestamps in the two logs. A late-arriving request adds or
    retracts deliveries for statuses that arrived after it was sent. ``output`` contains the tables
    ``registry``, ``subscriptions``, ``store``, ``postings``, ``deliveries`` and ``quarantine``.
    """
    service = _EventTimeService(
        pattern=token_pattern(unicode_words),
        dictionary=open_dictionary(spark, dictionary, allow_missing_dictionary),
        registry=layouts.REGISTRATION_LOG.at(spark, f"{output}/registry"),
        subscriptions=layouts.SUBSCRIPTION_LOG.at(spark, f"{output}/subscriptions"),
        store=layouts.DATED_DOCUMENTS.at(spark, f"{output}/store"),
        index=layouts.DATED_POSTINGS.at(spark, f"{output}/postings"),
        deliveries=layouts.ROUTED_MESSAGES.at(spark, f"{output}/deliveries"),
        quarantine=layouts.QUARANTINE.at(spark, f"{output}/quarantine"),
    )
    events = open_topic(requests).read_stream(spark, schemas.SUBSCRIPTION_EVENTS)
    decoded = decode(open_topic(post_topic).read_stream(spark, schemas.STATUS_MESSAGES))
    combined_stream = events.withColumn("is_request", F.lit(True)).unionByName(
        decoded.withColumn("is_request", F.lit(False)), allowMissingColumns=True
    )
    return for_each_batch(combined_stream, service.handle, checkpoint, drain)


@dataclass(frozen=True)
class _EventTimeService:
    pattern: str
    dictionary: Table
    registry: Table
    subscriptions: Table
    store: Table
    index: Table
    deliveries: Table
    quarantine: Table

    def handle(self, batch_df: DataFrame, batch_label: str) -> None:
        events = batch_df.filter("is_request")
        decoded = batch_df.filter("NOT is_request")
        messages = parse_query_messages(build_registration_requests(events))
        posts = to_documents(decoded, "arrived_at")
        rejected_rows = rejected(messages, "subscription_events").union(
            rejected(decoded, "status_messages")
        )
        postings = build_postings(
            posts.select("seq", "id", "arrived_at", "text"), self.pattern
        )
        request_times = choices(events).select("query_id", "sent_at")
        request_times = request_times.union(
            accepted(messages).select("query_id", "sent_at")
        )
        spark = batch_df.sparkSession

        def write_logs_and_deliveries() -> None:
            affected_queries, (min_sent_at, _), *_ = run_concurrently(
                spark,
                lambda: materialize(
                    request_times.groupBy("query_id").agg(
                        F.min("sent_at").alias("since")
                    )
                ),
                lambda: get_time_bounds(request_times, "sent_at"),
                lambda: self.registry.append(
                    expand_from_stored_dictionary(accepted(messages), self.dictionary),
                    batch_label,
                ),
                lambda: self.subscriptions.append(choices(events), batch_label),
            )
            # Write deliveries last, so a replay sees this batch in the logs but not in the deliveries.
            self.deliveries.append(
                self._delivery_changes(postings, affected_queries, min_sent_at),
                batch_label,
            )

        run_concurrently(
            spark,
            write_logs_and_deliveries,
            lambda: self.store.append(posts, batch_label),
            lambda: self.index.append(postings, batch_label),
            lambda: self.quarantine.append(rejected_rows, batch_label),
        )

    def _delivery_changes(
        self, new_postings: DataFrame, affected_queries: DataFrame, min_sent_at: Column
    ) -> DataFrame:
        """Return deliveries for new posts and corrections to past deliveries for ``affected_queries``.

        Each affected query looks up its terms in the stored postings from its earliest request (``since``)
        onward. Post text is not reread, and history is sorted only for queries that match a post.
        """
        spark = affected_queries.sparkSession
        registry_log = self.registry.read().withColumn("expansion", F.xxhash64("terms"))

        def join_in_backfill_window(
            df: DataFrame, keys_df: DataFrame, join_key: str
        ) -> DataFrame:
            recent_df = df.filter(F.col("arrived_at") >= min_sent_at)
            return (
                fan_out_join(recent_df, keys_df, [join_key])
                .filter("arrived_at >= since")
                .drop("since")
            )

        terms = registry_log.select(
            *_VERSION_KEY, F.explode("terms").alias("term")
        ).distinct()
        new_matches, backfill_matches, existing_deliveries = run_concurrently(
            spark,
            lambda: fan_out_join(new_postings, terms, ["term"]),
            lambda: join_in_backfill_window(
                self.index.read(), terms.join(affected_queries, "query_id"), "term"
            ),
            lambda: self.deliveries.read(
                lambda df: join_in_backfill_window(df, affected_queries, "query_id")
            ),
        )
        matches = materialize(
            new_matches.unionByName(backfill_matches).drop("term").distinct()
        )

        def get_version_periods() -> DataFrame:
            return collapse_state_runs(
                _filter_by_queries(registry_log, matches), ["query_id"], ["expansion"]
            ).drop("run_no", "events")

        def get_subscription_periods() -> DataFrame:
            return build_subscription_periods(
                _filter_by_queries(self.subscriptions.read(), matches)
            ).drop("period_no")

        join_versions, join_subscribers = run_concurrently(
            spark,
            lambda: prepare_interval_join(
                get_version_periods(), _VERSION_KEY, "arrived_at"
            ),
            lambda: prepare_interval_join(
                get_subscription_periods(), ["query_id"], "arrived_at"
            ),
        )
        expected_deliveries = join_subscribers(
            join_versions(matches).drop("expansion")
        ).withColumn("sign", F.lit(1))
        return self.deliveries.layout.fold(
            expected_deliveries.unionByName(
                existing_deliveries.withColumn("sign", F.lit(-1))
            )
        )


def _filter_by_queries(df: DataFrame, queries: DataFrame) -> DataFrame:
    return skew_join(
        df, queries.select("query_id").distinct(), ["query_id"], "left_semi"
    )
