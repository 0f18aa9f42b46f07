"""Streaming jobs that incrementally update the synonym dictionary and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearsay import layouts
from nearsay.functions.word_boundaries import token_pattern
from nearsay.operators.dictionary import parse_file_pairs
from nearsay.operators.index import index_entries
from nearsay.operators.lines import parse_synonym_lines, rejected
from nearsay.sources import schemas
from nearsay.sources.scratch import cached
from nearsay.sources.topics import Topic, open_topic
from nearsay.streaming.runner import (
    QUERY_INTERVAL,
    for_each_batch,
    read_deduplicated_post_stream,
)


def start_dictionary_loads(
    spark: SparkSession,
    lines: Topic | str,
    dictionary: str,
    loads: str,
    quarantine: str,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Upsert pairs from incoming synonym files into the dictionary and record their load times."""
    dictionary_table = layouts.DICTIONARY.at(spark, dictionary)
    load_history_table = layouts.DICTIONARY_LOADS.at(spark, loads)
    quarantine_table = layouts.QUARANTINE.at(spark, quarantine)
    key_cols = ["word", "synonym"]

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        quarantine_table.append(
            rejected(parse_synonym_lines(batch_df), "synonym_lines"), batch_label
        )
        pair_stats = (
            parse_file_pairs(batch_df)
            .groupBy(*key_cols, "score")
            .agg(
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
                F.count("*").alias("line_count"),
            )
        )
        with cached(pair_stats) as pairs:
            existing_pairs = dictionary_table.read(
                lambda df: df.join(pairs, key_cols, "left_semi")
            )
            # Write the load history first, because updating the dictionary overwrites the previous scores.
            load_history_table.append(
                pairs.join(
                    existing_pairs.toDF(*key_cols, "previous_score"), key_cols, "left"
                ),
                batch_label,
            )
            dictionary_table.append(pairs, batch_label)

    line_stream = open_topic(lines).read_stream(spark, schemas.SYNONYM_LINES)
    return for_each_batch(line_stream, upsert_batch, checkpoint, drain, QUERY_INTERVAL)


def start_index_updates(
    spark: SparkSession,
    statuses: Topic | str,
    index: str,
    statistics: str,
    checkpoint: str,
    unicode_words: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Add each new post to the search index and update the term statistics."""
    index_table = layouts.INDEX.at(spark, index)
    statistics_table = layouts.TERM_STATISTICS.at(spark, statistics)

    def index_batch(posts: DataFrame, batch_label: str) -> None:
        with cached(index_entries(posts, token_pattern(unicode_words))) as entries:
            index_table.append(entries, batch_label)
            term_stats = entries.groupBy("term").agg(
                F.count("*").alias("posts"),
                F.sum("occurrences").alias("occurrences"),
                F.min("created_at").alias("first_seen"),
                F.max("created_at").alias("last_seen"),
            )
            statistics_table.append(term_stats, batch_label)

    return for_each_batch(
        read_deduplicated_post_stream(spark, statuses), index_batch, checkpoint, drain
    )
