"""Ingestion plans that decode, validate and store raw messages and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.functions.text import ascii_tokens
from nearsay.jobs.corpus import load_corpus_lines
from nearsay.jobs.documents import backfill_archive, compact_store
from nearsay.jobs.validation import PARSERS, validate_inputs
from nearsay.operators import statuses
from nearsay.sources.inputs import input_path, repartition_if_small, read_input
from nearsay.sources.scratch import new_scratch_path
from nearsay.sources.topics import ParquetFolder


def decode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse post topic messages into typed rows, classified as ``status``, ``other`` or ``broken``."""
    return statuses.to_typed_rows(
        repartition_if_small(read_input(spark, data_dir, "status_messages"), "seq")
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival lag quantiles and the number of statuses delayed by over 5 s."""
    return statuses.compute_arrival_lag(read_input(spark, data_dir, "status_messages"))


def quarantine_bad_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the four raw inputs and return the invalid records with their rejection reasons.

    Writes ``quarantine``, with their raw text, and ``counts`` per input.
    """
    output = output or new_scratch_path(spark)
    inputs = {name: read_input(spark, data_dir, name) for name in PARSERS}
    quarantine_table = validate_inputs(
        spark, inputs, f"{output}/quarantine", f"{output}/counts"
    )
    return quarantine_table.read().select("source_table", "record_id", "reason")


def backfill_archive_to_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill archived English statuses and return the stored rows with their matched query counts.

    Writes ``store``, ``deliveries`` and ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    store = backfill_archive(
        spark,
        archive=ParquetFolder(input_path(data_dir, "status_messages")),
        registry=input_path(data_dir, "standing_queries"),
        store=f"{output}/store",
        deliveries=f"{output}/deliveries",
        quarantine=f"{output}/quarantine",
        checkpoint=f"{output}/checkpoint",
    )
    return store.read().drop("seq")


def compact_document_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest record for each English status, excluding those deleted by their authors.

    Writes ``store`` and ``ledger``.
    """
    output = output or new_scratch_path(spark)
    messages_path = input_path(data_dir, "status_messages")
    return (
        compact_store(spark, messages_path, f"{output}/store", f"{output}/ledger")
        .read()
        .drop("seq")
    )


def keyed_line_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each ``key:text`` line into its key and ASCII tokens.

    Writes ``corpus`` and ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    lines = read_input(spark, data_dir, "keyed_lines")
    return load_corpus_lines(lines, f"{output}/corpus", f"{output}/quarantine").read()


def ascii_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into the ASCII tokens used to train word embedding models."""
    documents = repartition_if_small(read_input(spark, data_dir, "documents"), "doc_id")
    tokenized = documents.select("doc_id", ascii_tokens("text").alias("tokens"))
    return tokenized.withColumn("token_count", F.size("tokens"))
