"""Schemas and merge rules for all tables that the jobs maintain.

Open a table with ``LAYOUT.at(spark, path)`` and get its current rows with ``.read()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.operators.delivery import latest_feed_entries, latest_matches_per_query
from nearsay.operators.ranking import latest_per_key
from nearsay.operators.subscriptions import last_choices
from nearsay.sources import schemas
from nearsay.sources.store import WRITE_NO, Layout, Transform


def _aggregate_by(*keys: str, **aggregates: str) -> Transform:
    """Return a transform that groups by ``keys`` and applies one SQL aggregate per non-key column."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    )


def _sum_signed_amounts(amount_col: str) -> Transform:
    """Return a transform that sums signed amounts, so appending a row's negated amount retracts it."""

    def sum_amounts(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(rows.drop(amount_col, WRITE_NO).columns).agg(
            F.sum(amount_col).alias(amount_col)
        )
        return totals.filter(F.col(amount_col) != 0)

    return sum_amounts


def _latest_entries_since_rebuild(rows: DataFrame) -> DataFrame:
    """Keep each subscriber's last rebuild marker and the latest entries written with or after it."""
    is_marker = F.col("query_id").isNull()
    rebuild_write_no = F.max(F.when(is_marker, F.col(WRITE_NO))).over(
        Window.partitionBy("subscriber")
    )
    current = rows.withColumn("since", F.zeroifnull(rebuild_write_no)).filter(
        F.col(WRITE_NO) >= F.col("since")
    )
    entries = current.filter(~is_marker).dropDuplicates(
        ["subscriber", "query_id", "id"]
    )
    return latest_feed_entries(entries).unionByName(current.filter(is_marker))


_POST_SCHEMA = "id bigint, text string, username string, hashtags string"

QUARANTINE = Layout(
    "source_table string, record_id bigint, reason string, raw_text string, file string"
)
INPUT_COUNTS = Layout("source_table string, accepted bigint, rejected bigint")

# Words and synonyms

CORPUS = Layout("line_id bigint, line_key string, tokens array<string>")
WORD_VECTORS = Layout(schemas.WORD_VECTORS)
CLUSTER_CENTROIDS = Layout("cluster_no int, words bigint, centre array<double>")
PROJECTION = Layout("mean array<double>, directions array<array<double>>")
PAIR_CLASSIFIER = Layout("intercept double, weights array<double>")
CLASSIFIER_QUALITY = Layout(
    "labelled_pairs bigint, mean_label double, mean_probability double,"
    " area_under_roc double, cosine_area_under_roc double"
)
EXCLUDED_PAIRS = Layout(f"{schemas.SYNONYM_PAIRS}, reason string")
DICTIONARY = Layout(
    schemas.SYNONYM_PAIRS,
    fold=_aggregate_by("word", "synonym", score=f"max_by(score, {WRITE_NO})"),
)
DICTIONARY_LOADS = Layout(
    "word string, synonym string, first_loaded_at timestamp, last_loaded_at timestamp,"
    " line_count bigint, previous_score double",
    fold=_aggregate_by(
        "word",
        "synonym",
        first_loaded_at="min(first_loaded_at)",
        last_loaded_at="max(last_loaded_at)",
        line_count="sum(line_count)",
        previous_score=f"min_by(previous_score, {WRITE_NO})",
    ),
)

# Queries and subscriptions

# ``seq`` is the sequence number of the last message that updated the query, or null if there is none.
REGISTRY = Layout(
    f"{schemas.STANDING_QUERIES}, seq bigint",
    fold=lambda rows: latest_per_key(rows, ["query_id"], ["seq", WRITE_NO]),
)
REGISTRATION_LOG = Layout(f"{schemas.STANDING_QUERIES}, seq bigint, sent_at timestamp")
REGISTRY_HISTORY = Layout(
    "query_id string, version_no int, body string, messages bigint,"
    " valid_from timestamp, valid_to timestamp"
)
# Unsubscribes are kept as tombstones (``follows`` is false) so an older subscribe can't override them.
SUBSCRIPTIONS = Layout(
    "subscriber bigint, query_id string, seq bigint, follows boolean", fold=last_choices
)
SUBSCRIPTION_LOG = Layout(f"{SUBSCRIPTIONS.schema}, sent_at timestamp")

# Posts

DOCUMENTS = Layout(f"seq bigint, {_POST_SCHEMA}, matched_queries bigint")
DATED_DOCUMENTS = Layout(f"seq bigint, {_POST_SCHEMA}, arrived_at timestamp")
# A deleted status is stored as a tombstone with null ``copies``.
CURRENT_DOCUMENTS = Layout(
    f"{_POST_SCHEMA}, copies bigint, seq bigint",
    fold=lambda rows: latest_per_key(rows, ["id"], [WRITE_NO]),
    visible="copies IS NOT NULL",
)
APPLIED_MESSAGES = Layout("seq bigint, id bigint, is_deletion boolean")
INDEX = Layout(
    "term string, id bigint, occurrences int, first_position int",
    sort_by=("term", "id"),
)
DATED_POSTINGS = Layout(
    "term string, seq bigint, id bigint, arrived_at timestamp",
    sort_by=("term", "arrived_at"),
)
TERM_STATISTICS = Layout(
    "term string, posts bigint, occurrences bigint, first_seen timestamp, last_seen timestamp",
    fold=_aggregate_by(
        "term",
        posts="sum(posts)",
        occurrences="sum(occurrences)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    ),
)
BATCH_SIZES = Layout("batch string, records bigint")
TOPIC_FLOW = Layout(
    "topic_partition int, hour_start timestamp, records bigint,"
    " first_offset bigint, last_offset bigint",
    fold=_aggregate_by(
        "topic_partition",
        "hour_start",
        records="sum(records)",
        first_offset="min(first_offset)",
        last_offset="max(last_offset)",
    ),
)

# Matches and deliveries

DELIVERIES = Layout(
    f"seq bigint, query_id string, {_POST_SCHEMA}", sort_by=("query_id", "id")
)
MATCHED_MESSAGES = Layout("query_id string, id bigint, seq bigint")
MATCHED_POSTS = Layout("query_id string, id bigint, is_exact boolean")
ROUTED_POSTS = Layout(
    "subscriber bigint, query_id string, id bigint, created_at timestamp",
    sort_by=("subscriber", "created_at", "id"),
)
ROUTED_MESSAGES = Layout(
    "seq bigint, query_id string, subscriber bigint, id bigint, arrived_at timestamp, sign bigint",
    fold=_sum_signed_amounts("sign"),
    sort_by=("subscriber", "seq"),
)
NEWEST_MATCHES = Layout(
    "query_id string, id bigint, text string, created_at timestamp",
    fold=lambda rows: latest_matches_per_query(rows.drop(WRITE_NO).distinct()),
)
# A row with a null ``query_id`` is a feed rebuild marker. Its ``id`` is a hash of the subscribed queries.
FEEDS = Layout(
    "subscriber bigint, entry_no int, query_id string, id bigint, text string, created_at timestamp",
    fold=_latest_entries_since_rebuild,
    sort_by=("subscriber", "entry_no"),
    visible="query_id IS NOT NULL",
)
FEED_MARKS = Layout(
    FEEDS.schema, fold=_latest_entries_since_rebuild, visible="query_id IS NULL"
)
MATCH_RATES = Layout(
    "query_id string, window_start timestamp, posts bigint, synonym_only_posts bigint",
    fold=_aggregate_by(
        "query_id",
        "window_start",
        posts="sum(posts)",
        synonym_only_posts="sum(synonym_only_posts)",
    ),
)
HOURLY_MATCHES = Layout(
    "hour_start timestamp, query_id string, posts bigint",
    fold=_aggregate_by("hour_start", "query_id", posts="sum(posts)"),
)
TRENDS = Layout(
    "hour_start timestamp,"
    " leaders array<struct<trend_no: int, query_id: string, posts: bigint, previous_posts: bigint>>",
    fold=_aggregate_by("hour_start", leaders=f"max_by(leaders, {WRITE_NO})"),
)
MATCH_RUNS = Layout(
    "query_id string, started_at timestamp, ended_at timestamp, posts bigint",
    fold=_sum_signed_amounts("posts"),
)
