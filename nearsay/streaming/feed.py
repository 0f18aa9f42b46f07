"""Jobs that populate and monitor the post topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearsay import layouts
from nearsay.functions.clock import utc_hour
from nearsay.functions.geo import FEED_REGION, Region
from nearsay.operators.statuses import (
    LANGUAGE,
    decode,
    filter_by_language,
    filter_by_region,
)
from nearsay.session import run_concurrently
from nearsay.sources import schemas
from nearsay.sources.topics import Topic, open_topic
from nearsay.streaming.runner import for_each_batch, start


def start_region_feed(
    spark: SparkSession,
    feed: Topic | str,
    topic: Topic | str,
    checkpoint: str,
    region: Region = FEED_REGION,
    lang: str = LANGUAGE,
    drain: bool = False,
) -> StreamingQuery:
    """Filter the feed's statuses by region and language, and forward them to a topic byte for byte."""
    messages = open_topic(feed).read_stream(spark, schemas.STATUS_MESSAGES)
    decoded = decode(messages, ["lang", "coordinates", "place"])
    filtered = filter_by_region(filter_by_language(decoded, lang), region).select(
        messages.columns
    )
    return start(spark, open_topic(topic).write_stream(filtered), checkpoint, drain)


def start_topic_monitor(
    spark: SparkSession,
    topic: Topic | str,
    flow: str,
    batches: str,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Track a topic's record counts and offset ranges per partition and hour, and each batch's size."""
    flow_table = layouts.TOPIC_FLOW.at(spark, flow)
    sizes_table = layouts.BATCH_SIZES.at(spark, batches)

    def process_batch(records: DataFrame, label: str) -> None:
        counts = records.groupBy(
            "topic_partition", utc_hour("arrived_at").alias("hour_start")
        ).agg(
            F.count("*").alias("records"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
        batch_size = records.select(
            F.lit(label).alias("batch"), F.count("*").alias("records")
        )
        run_concurrently(
            spark,
            lambda: flow_table.append(counts, label),
            lambda: sizes_table.append(batch_size, label),
        )

    record_metadata = (
        open_topic(topic)
        .read_stream(spark, schemas.STATUS_MESSAGES)
        .drop("seq", "payload")
    )
    return for_each_batch(record_metadata, process_batch, checkpoint, drain)
