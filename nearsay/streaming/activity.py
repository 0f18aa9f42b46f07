"""Jobs that track match activity per standing query. Late posts update their event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearsay import layouts
from nearsay.functions.clock import HOUR, add_seconds
from nearsay.functions.word_boundaries import token_pattern
from nearsay.operators import activity
from nearsay.operators.joins import filter_by_keys
from nearsay.operators.matching import match, match_with_exact_flag
from nearsay.sources.scratch import cached, materialize
from nearsay.sources.topics import Topic
from nearsay.streaming.matching import read_candidate_queries
from nearsay.streaming.runner import (
    for_each_batch,
    read_deduplicated_post_stream,
    get_time_bounds,
)


def start_match_rates(
    spark: SparkSession,
    statuses: Topic | str,
    registry: str,
    rates: str,
    checkpoint: str,
    unicode_words: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain each query's match counts over a one-hour sliding window."""
    registry_table = layouts.REGISTRY.at(spark, registry)
    pattern = token_pattern(unicode_words)
    rates_table = layouts.MATCH_RATES.at(spark, rates)

    def process_batch(posts: DataFrame, label: str) -> None:
        matches = match_with_exact_flag(
            posts, read_candidate_queries(posts, registry_table, pattern), pattern
        )
        rates_table.append(activity.sliding_counts(matches), label)

    return for_each_batch(
        read_deduplicated_post_stream(spark, statuses), process_batch, checkpoint, drain
    )


def start_trending_queries(
    spark: SparkSession,
    statuses: Topic | str,
    registry: str,
    hourly_counts: str,
    trends: str,
    checkpoint: str,
    unicode_words: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain each hour's ``leaders``: the queries with the largest hour-over-hour rise in matches."""
    registry_table = layouts.REGISTRY.at(spark, registry)
    pattern = token_pattern(unicode_words)
    counts_table = layouts.HOURLY_MATCHES.at(spark, hourly_counts)
    trends_table = layouts.TRENDS.at(spark, trends)

    def process_batch(posts: DataFrame, label: str) -> None:
        matches = match(
            posts, read_candidate_queries(posts, registry_table, pattern), pattern
        )
        batch_counts = materialize(activity.hourly_counts(matches))
        counts_table.append(batch_counts, label)

        def shift_hours(*offsets: int) -> DataFrame:
            hours = F.array(
                *(add_seconds("hour_start", offset * HOUR) for offset in offsets)
            )
            return batch_counts.select(F.explode(hours).alias("hour_start")).distinct()

        # A match affects the ranking of its own hour and the next; each is compared with its previous hour.
        min_hour, max_hour = get_time_bounds(batch_counts, "hour_start")
        in_range = F.col("hour_start").between(
            add_seconds(min_hour, -HOUR), add_seconds(max_hour, HOUR)
        )
        adjacent_counts = counts_table.read(
            lambda df: filter_by_keys(
                df.filter(in_range), shift_hours(-1, 0, 1), ["hour_start"]
            )
        )
        entry = F.struct("trend_no", "query_id", "posts", "previous_posts")
        leaders = (
            activity.rising_queries(adjacent_counts)
            .groupBy("hour_start")
            .agg(F.sort_array(F.collect_list(entry)).alias("leaders"))
        )
        trends_table.append(
            shift_hours(0, 1).join(leaders, "hour_start", "left"), label
        )

    return for_each_batch(
        read_deduplicated_post_stream(spark, statuses), process_batch, checkpoint, drain
    )


def start_match_bursts(
    spark: SparkSession,
    statuses: Topic | str,
    registry: str,
    runs: str,
    bursts: str,
    checkpoint: str,
    gap_seconds: int = activity.BURST_GAP,
    least_posts: int = activity.BURST_POSTS,
    unicode_words: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Sessionize each query's matches into ``runs``; those reaching ``least_posts`` also go to ``bursts``."""
    registry_table = layouts.REGISTRY.at(spark, registry)
    pattern = token_pattern(unicode_words)
    runs_table = layouts.MATCH_RUNS.at(spark, runs)
    bursts_table = layouts.MATCH_RUNS.at(spark, bursts)
    merge_deltas = layouts.MATCH_RUNS.fold

    def process_batch(posts: DataFrame, label: str) -> None:
        matches = match(
            posts, read_candidate_queries(posts, registry_table, pattern), pattern
        )
        batch_runs = materialize(activity.runs_per_time_bucket(matches, gap_seconds))
        min_time, max_time = get_time_bounds(posts, "created_at")
        in_range = (F.col("ended_at") >= add_seconds(min_time, -gap_seconds)) & (
            F.col("started_at") <= add_seconds(max_time, gap_seconds)
        )
        adjacent_runs = runs_table.read(
            lambda df: activity.find_adjacent_runs(
                df.filter(in_range), batch_runs, gap_seconds
            )
        )
        merged_runs = activity.merge_runs(
            batch_runs.unionByName(adjacent_runs), gap_seconds
        )
        retractions = adjacent_runs.withColumn("posts", -F.col("posts"))
        with cached(merged_runs.unionByName(retractions)) as deltas:
            bursts_table.append(
                merge_deltas(deltas.filter(F.abs("posts") >= least_posts)), label
            )
            # Write the runs last, so that a replay reads them as they were before this batch.
            runs_table.append(merge_deltas(deltas), label)

    return for_each_batch(
        read_deduplicated_post_stream(spark, statuses), process_batch, checkpoint, drain
    )
