"""Time-based aggregations of query matches: rates, trends and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.functions.clock import HOUR, MINUTE, add_seconds, time_bucket, utc_hour
from nearsay.operators.ranking import top_k

BURST_GAP = 10 * MINUTE
BURST_POSTS = 5


def sliding_counts(
    matches: DataFrame, duration: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count total and synonym-only matches per query and sliding window."""
    return (
        matches.groupBy("query_id", F.window("created_at", duration, slide))
        .agg(
            F.count("*").alias("posts"),
            F.expr("count_if(NOT is_exact) AS synonym_only_posts"),
        )
        .selectExpr(
            "query_id", "window.start AS window_start", "posts", "synonym_only_posts"
        )
    )


def hourly_counts(matches: DataFrame) -> DataFrame:
    """Count matching ``posts`` per UTC hour and query."""
    hour = utc_hour("created_at").alias("hour_start")
    return matches.groupBy(hour, "query_id").agg(F.count("*").alias("posts"))


def rising_queries(counts: DataFrame, k: int = 10) -> DataFrame:
    """For each hour, return the ``k`` queries with the largest hour-over-hour increase in matches."""
    increases = (
        counts.withColumn("next_hour", add_seconds("hour_start", HOUR))
        .selectExpr(
            "query_id",
            "stack(2, hour_start, posts, 0L, next_hour, 0L, posts) AS (hour_start, now, before)",
        )
        .groupBy("hour_start", "query_id")
        .agg(F.sum("now").alias("posts"), F.sum("before").alias("previous_posts"))
        .filter("posts > previous_posts")
    )
    return top_k(
        increases,
        ["hour_start"],
        [F.expr("previous_posts - posts"), "query_id"],
        k,
        "trend_no",
    )


def runs_per_time_bucket(matches: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Aggregate matches into one run per query and ``gap``-second bucket, which cannot contain a longer gap."""
    return (
        matches.groupBy("query_id", time_bucket("created_at", gap).alias("slot"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("posts"),
        )
        .drop("slot")
    )


def find_adjacent_runs(
    runs: DataFrame, new_runs: DataFrame, gap: int = BURST_GAP
) -> DataFrame:
    """Return the runs that overlap, or are within ``gap`` seconds of, a new run of the same query."""
    padded_runs = new_runs.select(
        "query_id", add_seconds("started_at", -gap), add_seconds("ended_at", gap)
    )
    is_adjacent = F.expr(
        "query_id = owner AND ended_at >= since AND started_at <= until"
    )
    return runs.join(
        padded_runs.toDF("owner", "since", "until"), is_adjacent, "left_semi"
    )


def merge_runs(runs: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Sessionize each query's runs by merging those that overlap or are at most ``gap`` seconds apart.

    A query has at most about one run per time bucket, so the size of its window partition is bounded
    by the time range, regardless of how many posts it matches.
    """
    query_window = Window.partitionBy("query_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        query_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "follows_pause", F.col("started_at") > add_seconds(prev_max_end, gap)
        )
        .withColumn("run_no", F.count_if("follows_pause").over(query_window))
        .groupBy("query_id", "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("posts").alias("posts"),
        )
        .drop("run_no")
    )
