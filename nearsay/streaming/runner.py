"""Helpers for starting streams and processing their micro-batches with exactly-once semantics.

Every job takes a ``checkpoint`` directory to resume from and a ``drain`` flag. With ``drain``, it
processes all available data and stops; otherwise it runs until stopped.

No job sets a watermark, so late data is never dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nearsay.operators.statuses import LANGUAGE
from nearsay.session import is_local_mode, session_settings, get_unset_defaults
from nearsay.sources import schemas
from nearsay.sources.inputs import number_lines
from nearsay.sources.scratch import cached
from nearsay.sources.topics import Topic, open_topic

POST_INTERVAL = "5 seconds"
QUERY_INTERVAL = "10 seconds"

_SALT_BUCKETS = 256
_LINES_PER_BATCH = 2**38

_log = logging.getLogger(__name__)

# State grows without bound, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    drain: bool,
    interval: str = POST_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query from a configured writer."""
    writer = (
        writer.trigger(availableNow=True)
        if drain
        else writer.trigger(processingTime=interval)
    )
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Every partition commits its state on every batch, and state partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_settings(spark, get_unset_defaults(spark, defaults)):
        return writer.option("checkpointLocation", checkpoint).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    drain: bool,
    interval: str = POST_INTERVAL,
) -> StreamingQuery:
    """Log each micro-batch's size and call ``handler(batch_df, label)`` if it is non-empty.

    A batch replayed after a failure has the same rows and label as before. Appends that use the label
    are therefore idempotent: missed writes are completed and committed ones are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark stores this id in the checkpoint. A new checkpoint gets a new id and restarts at batch 0.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark disables adaptive query execution for stateful streams, but the joins need it to handle skew.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}), cached(
            batch_df
        ):
            row_count = batch_df.count()
            _log.info("stream %s, batch %d: %d records", stream_id, batch_id, row_count)
            if row_count:
                handler(
                    _with_line_numbers(batch_df, batch_id), f"{stream_id}.{batch_id}"
                )

    return start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        checkpoint,
        drain,
        interval,
    )


def _with_line_numbers(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Assign sequence numbers to text file lines. Records from other topics already have them."""
    if "split" not in batch_df.columns:
        return batch_df
    return number_lines(
        batch_df,
        "seq" if "seq" in batch_df.columns else "line_id",
        batch_id * _LINES_PER_BATCH,
    )


def read_post_stream(
    spark: SparkSession, statuses: Topic | str, lang: str = LANGUAGE
) -> DataFrame:
    """Stream the ``id``, ``text`` and ``created_at`` of posts in ``lang``, including duplicates."""
    stream = open_topic(statuses).read_stream(spark, schemas.STATUSES)
    return stream.filter(F.col("lang") == lang).select("id", "text", "created_at")


def read_deduplicated_post_stream(
    spark: SparkSession, statuses: Topic | str, lang: str = LANGUAGE
) -> DataFrame:
    """Like :func:`read_post_stream`, but deduplicated by id. Seen ids are kept in streaming state."""
    # A micro-batch retains its partitioning by id only if the column is renamed, which saves a shuffle.
    posts = read_post_stream(spark, statuses, lang).selectExpr(
        "id AS status_id", "text", "created_at"
    )
    return _deduplicate_with_salt(posts, "status_id").withColumnRenamed(
        "status_id", "id"
    )


def _deduplicate_with_salt(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key in two stages, since Spark does no map-side deduplication on streams.

    The first stage salts the key to spread its duplicates across tasks, keeping one row per salt bucket.
    """
    salted = stream.withColumn(
        "salt", F.spark_partition_id() % _SALT_BUCKETS
    ).dropDuplicates([key, "salt"])
    return salted.drop("salt").dropDuplicates([key])


def get_time_bounds(df: DataFrame, time_col: Column | str) -> tuple[Column, Column]:
    """Return the minimum and maximum timestamps as literals, so scans can skip files outside the range."""
    bounds = df.select(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds
    )
    return min_time, max_time
