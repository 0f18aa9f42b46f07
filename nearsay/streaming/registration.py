"""Jobs that apply user requests to the query registry and the subscriptions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearsay import layouts
from nearsay.operators.expansion import expand_with_pairs, get_usable_pairs
from nearsay.operators.lines import parse_query_messages, rejected
from nearsay.operators.registry import get_current_registrations
from nearsay.operators.subscriptions import (
    choices,
    last_choices,
    build_registration_requests,
)
from nearsay.session import run_concurrently
from nearsay.sources import schemas
from nearsay.sources.store import Table
from nearsay.sources.topics import Topic, open_topic
from nearsay.streaming.runner import QUERY_INTERVAL, for_each_batch, start


def start_registration(
    spark: SparkSession,
    topic: Topic | str,
    dictionary: str,
    registry: str,
    quarantine: str,
    checkpoint: str,
    drain: bool = False,
    interval: str = QUERY_INTERVAL,
    allow_missing_dictionary: bool = False,
) -> StreamingQuery:
    """Parse ``query_id:body`` messages and upsert them into the registry as expanded standing queries.

    Each query is expanded once, using the dictionary as of that batch. Its message with the highest
    ``seq`` wins, whichever batch it arrives in. A mistyped dictionary path would permanently register
    queries without synonyms, so the dictionary must exist unless ``allow_missing_dictionary`` is set.
    """
    dictionary_table = open_dictionary(spark, dictionary, allow_missing_dictionary)
    registry_table = layouts.REGISTRY.at(spark, registry)
    quarantine_table = layouts.QUARANTINE.at(spark, quarantine)

    def process_batch(messages: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            lambda: registry_table.append(
                expand_from_stored_dictionary(
                    get_current_registrations(messages), dictionary_table
                ),
                label,
            ),
            lambda: quarantine_table.append(
                rejected(parse_query_messages(messages), "query_messages"), label
            ),
        )

    messages = open_topic(topic).read_stream(spark, schemas.MESSAGES)
    return for_each_batch(messages, process_batch, checkpoint, drain, interval)


def open_dictionary(spark: SparkSession, path: str, allow_missing: bool) -> Table:
    dictionary = layouts.DICTIONARY.at(spark, path)
    return dictionary if allow_missing else dictionary.require()


def expand_from_stored_dictionary(queries: DataFrame, dictionary: Table) -> DataFrame:
    """Expand a batch of queries, reading only the dictionary entries for the words they contain."""
    return expand_with_pairs(
        queries, dictionary.read(lambda pairs: get_usable_pairs(pairs, queries))
    )


def start_subscription_requests(
    spark: SparkSession,
    requests: Topic | str,
    topic: Topic | str,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Publish a registration message for each subscribe request, keyed by query id to preserve order."""
    events = open_topic(requests).read_stream(spark, schemas.SUBSCRIPTION_EVENTS)
    messages = build_registration_requests(events).withColumn(
        "key", F.substring_index("payload", ":", 1)
    )
    return start(spark, open_topic(topic).write_stream(messages), checkpoint, drain)


def start_subscription_state(
    spark: SparkSession,
    requests: Topic | str,
    subscriptions: str,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the subscriptions table. Rows where ``follows`` is true are active subscriptions."""
    subscriptions_table = layouts.SUBSCRIPTIONS.at(spark, subscriptions)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        subscriptions_table.append(last_choices(batch_df), label)

    events = open_topic(requests).read_stream(spark, schemas.SUBSCRIPTION_EVENTS)
    return for_each_batch(choices(events), process_batch, checkpoint, drain)
