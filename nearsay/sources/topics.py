"""Topic sources and sinks for the streaming jobs.

Jobs accept a :class:`Topic`, or an address that :func:`open_topic` can resolve.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

# Cap the batch size when processing a backlog, to limit how much is reprocessed after a failure.
BYTES_PER_BATCH = 64 * 1024**3
RECORDS_PER_BATCH = 100_000_000

# A Kafka record's ``seq`` is its millisecond timestamp, then this many bits from its partition and offset.
_ADDRESS_BITS = 21


class Topic(Protocol):
    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the topic as a stream with the given schema."""

    def write_stream(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each message's ``payload`` unchanged, with its ``key`` if any."""


@dataclass(frozen=True)
class ParquetFolder:
    """A topic backed by a Parquet directory or a single Parquet file. Writes are exactly-once."""

    path: str
    files_per_batch: int | None = None

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        path = self.path.rstrip("/")
        if path.endswith(".parquet"):
            # The file source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[t]"
        return (
            _build_file_reader(spark, self.files_per_batch).schema(schema).parquet(path)
        )

    def write_stream(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class TextFolder:
    """A topic backed by text files with one payload per line, timestamped by file modification time.

    Each line carries its source ``file`` and input ``split``. Micro-batch jobs use these to number
    the lines, ordered by batch, file name and position in the file.
    """

    path: str
    files_per_batch: int | None = None

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        lines = _build_file_reader(spark, self.files_per_batch).text(self.path)
        return _to_records(
            lines,
            f"{schema}, file string, split bigint",
            text="value",
            time="_metadata.file_modification_time",
            file="_metadata.file_path",
            split="_metadata.file_block_start",
        )

    def write_stream(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; writes are at-least-once."""

    brokers: str
    name: str
    records_per_batch: int = RECORDS_PER_BATCH

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        return from_kafka_records(
            spark.readStream.load(format="kafka", **options), schema
        )

    def write_stream(self, messages: DataFrame) -> DataStreamWriter:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        return to_kafka_records(messages).writeStream.format("kafka").options(**options)


def open_topic(topic: Topic | str) -> Topic:
    """Resolve ``kafka://BROKERS/NAME``, ``text:FOLDER`` or a Parquet directory path to a topic."""
    if not isinstance(topic, str):
        return topic
    if topic.startswith("kafka:"):
        uri_match = re.fullmatch(r"kafka://([^/]+)/([^/]+)", topic)
        if not uri_match:
            raise ValueError(f"expected kafka://BROKERS/NAME, not {topic!r}")
        return KafkaTopic(*uri_match.groups())
    if topic.startswith("text:"):
        return TextFolder(topic.removeprefix("text:"))
    return ParquetFolder(topic)


def from_kafka_records(records: DataFrame, schema: str) -> DataFrame:
    """Convert Kafka records to the given schema.

    Offsets aren't comparable across partitions, so ``seq`` orders records by timestamp. Ties within a
    millisecond are broken by the low bits of the offset, which wrap about every two million records.
    """
    tiebreaker = f"pmod(offset + bigint(partition) * 65537, {2**_ADDRESS_BITS})"
    seq = f"shiftleft(unix_millis(timestamp), {_ADDRESS_BITS}) + {tiebreaker}"
    return _to_records(
        records,
        schema,
        text="string(value)",
        time="timestamp",
        seq=seq,
        line_id=seq,
        topic_partition="partition",
        topic_offset="offset",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka ``key`` and ``value`` columns, using a null key if there is none."""
    key_expr = "key" if "key" in messages.columns else "string(NULL) AS key"
    return messages.selectExpr(key_expr, "payload AS value")


def _to_records(
    raw_df: DataFrame, schema: str, text: str, time: str, **column_exprs: str
) -> DataFrame:
    """Map each record's text and timestamp to the schema, parsing other columns from the text as JSON."""
    column_exprs = {
        **dict.fromkeys(("seq", "line_id", "topic_partition", "topic_offset"), "NULL"),
        **dict.fromkeys(("payload", "line"), text),
        **dict.fromkeys(("arrived_at", "sent_at", "loaded_at"), time),
        **column_exprs,
    }
    fields = StructType.fromDDL(schema)
    parsed_json = F.from_json(
        F.expr(text), StructType([f for f in fields if f.name not in column_exprs])
    )
    columns = (
        F.expr(column_exprs[name]) if name in column_exprs else parsed_json[name]
        for name in fields.names
    )
    return raw_df.select(
        [column.cast(f.dataType).alias(f.name) for column, f in zip(columns, fields)]
    )


def _build_file_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which could drop a copied archive.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
