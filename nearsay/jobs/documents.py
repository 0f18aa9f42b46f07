"""Jobs for backfilling and compacting the document store."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.operators.joins import filter_by_keys
from nearsay.operators.ranking import latest_per_key
from nearsay.operators.statuses import (
    DOCUMENT_FIELDS,
    decode,
    extract_deletions,
    to_documents,
)
from nearsay.sources import schemas
from nearsay.sources.inputs import repartition_if_small
from nearsay.sources.scratch import cached, materialize
from nearsay.sources.store import Table
from nearsay.sources.topics import TextFolder, Topic
from nearsay.streaming.delivery import start_store_and_deliver


def backfill_archive(
    spark: SparkSession,
    archive: Topic | str,
    registry: str,
    store: str,
    deliveries: str,
    quarantine: str,
    checkpoint: str,
    unicode_words: bool = False,
) -> Table:
    """Backfill statuses from a directory of JSON Lines files using the streaming job for live posts.

    The checkpoint tracks processed files, so a rerun only ingests new ones.
    """
    source = TextFolder(archive) if isinstance(archive, str) else archive
    paths = registry, store, deliveries, quarantine, checkpoint
    start_store_and_deliver(
        spark, source, *paths, unicode_words=unicode_words, drain=True
    ).awaitTermination()
    return layouts.DOCUMENTS.at(spark, store)


def compact_store(spark: SparkSession, messages: str, store: str, ledger: str) -> Table:
    """Merge a table of raw messages into a store that holds the latest record per status.

    The ``ledger`` records the sequence number and status id of every applied message. This makes replays
    idempotent and lets a deletion also remove a status that arrives in a later run. Only the affected
    statuses are written, in a single upsert, so readers see the previous version of the store until the
    write completes.
    """
    store_table = layouts.CURRENT_DOCUMENTS.at(spark, store)
    ledger_table = layouts.APPLIED_MESSAGES.at(spark, ledger)
    raw = repartition_if_small(
        spark.read.schema(schemas.MESSAGES).parquet(messages), "seq"
    )
    with cached(
        decode(raw, (*DOCUMENT_FIELDS, "delete")).select("seq", "body")
    ) as decoded:
        incoming = to_documents(decoded)
        entries = incoming.selectExpr("seq", "id", "false AS is_deletion").union(
            extract_deletions(decoded).withColumn("is_deletion", F.lit(True))
        )
        applied_entries = materialize(
            filter_by_keys(ledger_table.read(), entries, ["id"])
        )
        new_entries = materialize(
            entries.join(applied_entries, ["seq", "id"], "left_anti")
        )
        ledger_table.append(new_entries)
        copies = F.when(~F.bool_or("is_deletion"), F.count("*")).alias("copies")
        copy_counts = applied_entries.unionByName(new_entries).groupBy("id").agg(copies)
        existing = store_table.read(
            lambda df: filter_by_keys(df, applied_entries, ["id"])
        ).drop("copies")
        latest = latest_per_key(
            incoming.unionByName(existing), ["id"], ["seq"]
        ).withColumnRenamed("id", "kept_id")
        return store_table.append(
            copy_counts.join(
                latest, F.expr("id = kept_id AND copies IS NOT NULL"), "left"
            )
        )
