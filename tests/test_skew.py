"""Test that skew-handling operators return correct results and distribute work across tasks."""

import random
from itertools import accumulate, cycle, groupby

import pytest
from pyspark.sql import functions as F

from nearsay.operators.iteration import propagate_values
from nearsay.operators.joins import (
    fan_out_join,
    fits_broadcast,
    interval_join,
    skew_join,
)
from nearsay.operators.ranking import number_rows, top_k
from nearsay.operators.recall import compare_term_sets
from nearsay.operators.timeline import with_running_total, collapse_state_runs
from nearsay.session import session_settings
from tests.support import assert_rows_equal, at, get_executed_plan, create_df

FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    counts_df = df.groupBy("key").count().filter("count > 0")

    def get_aggregate_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        )

    with session_settings(spark, FORCE_SKEW_JOIN_CONF):
        assert "skew=true" not in get_aggregate_plan(df.join(counts_df, "key", how))
        assert "skew=true" in get_aggregate_plan(skew_join(df, counts_df, ["key"], how))


def test_fan_out_join_distributes_hot_key_across_tasks(spark, like_large_data):
    left_df = spark.range(10).selectExpr("id % 2 AS key", "id AS row")
    right_df = spark.range(9000).selectExpr(
        "if(id < 8000, 0, id % 5) AS key", "id AS listener"
    )
    joined_df = fan_out_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_fan_out_join_drops_unmatched_rows_before_shuffle_when_keys_fit_broadcast(
    spark,
):
    left_df = spark.range(20_000).selectExpr("id AS key")
    right_df = spark.range(3000).selectExpr("id % 3 AS key", "id AS listener")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = fan_out_join(left_df, right_df, ["key"])
        assert "LeftOuter" not in get_executed_plan(joined_df)
        assert_rows_equal(joined_df, right_df.collect())


def test_fits_broadcast_uses_exploded_size(spark):
    small_df = spark.range(10)
    exploded_df = small_df.select(F.explode(F.array_repeat(F.lit("x" * 100), 1000)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(small_df)
        assert not fits_broadcast(exploded_df)


def test_interval_join_matches_rows_to_containing_intervals(spark, any_join_strategy):
    rng = random.Random(0)
    durations = [0, 1e-6, 1, 1.048576, 17, 5000, 4e8, None]
    starts = [rng.choice([0, -2e9]) + rng.uniform(0, 9000) for _ in range(120)]
    intervals = [
        (
            rng.randrange(2),
            i,
            at(start),
            None if duration is None else at(start + duration),
        )
        for i, (start, duration) in enumerate(zip(starts, cycle(durations)))
    ]
    boundaries = [
        boundary for interval in intervals for boundary in interval[2:] if boundary
    ]
    rows = [
        (key, timestamp)
        for key in (0, 1, 2)
        for timestamp in boundaries + [at(-3e9), at(3e9)]
    ]
    expected = [
        (key, timestamp, interval_id)
        for key, timestamp in rows
        for interval_key, interval_id, start, end in intervals
        if key == interval_key
        and start <= timestamp
        and (end is None or timestamp < end)
    ]
    joined_df = interval_join(
        create_df(spark, rows, "key int, at timestamp"),
        create_df(
            spark,
            intervals,
            "key int, period int, valid_from timestamp, valid_to timestamp",
        ),
        ["key"],
        "at",
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("most_per_window", [10, 10_000])
def test_state_runs_match_with_and_without_window_splitting(
    spark, like_large_data, most_per_window
):
    rng = random.Random(0)
    states = {
        "flips": rng.choices(["a", "b", None], k=200),
        "steady": ["a"] * 150 + ["b"],
        "single": ["a"],
    }
    events = [
        (key, at(n // 40), n, state)
        for key in states
        for n, state in enumerate(states[key])
    ]
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, run_number, run[0][3], len(run), run[0][1], end_time))
    rng.shuffle(events)
    events_df = create_df(
        spark, events, "key string, sent_at timestamp, seq int, body string"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert_rows_equal(
            collapse_state_runs(events_df, ["key"], ["body"], most_per_window), expected
        )


@pytest.mark.parametrize("most_per_window", [10, 10_000])
def test_running_totals_match_with_and_without_window_splitting(
    spark, like_large_data, most_per_window
):
    amounts = {"busy": random.Random(0).choices([-1, 0, 2], k=200), "quiet": [5, -5]}
    expected = [
        (key, n, amount, total)
        for key, values in amounts.items()
        for n, (amount, total) in enumerate(zip(values, accumulate(values)))
    ]
    df = create_df(spark, reversed(expected), "key string, at int, amount int")
    assert_rows_equal(
        with_running_total(df, ["key"], "at", "amount", "total", most_per_window),
        expected,
    )


@pytest.mark.parametrize("hub_bodies", [0, 12, 1000])
def test_post_counts_match_with_and_without_hot_terms(
    spark, any_join_strategy, hub_bodies
):
    rng = random.Random(0)
    post_tokens = [
        set(rng.choices("aaabbcdefgh", k=rng.randrange(4))) for _ in range(60)
    ]
    term_lists = {f"b{i}": rng.choices("aaaabbbcdefgz", k=3) for i in range(40)}
    terms_by_body = {
        body: {term: rng.random() < 0.5 for term in terms}
        for body, terms in term_lists.items()
    }

    def count_matching_posts(terms):
        return sum(not tokens.isdisjoint(terms) for tokens in post_tokens)

    expected = []
    for body, terms in terms_by_body.items():
        core_terms = [term for term in terms if terms[term]]
        expected.append(
            (
                body,
                count_matching_posts(terms),
                count_matching_posts(core_terms),
                len(terms) - len(core_terms),
            )
        )
    posts = create_df(
        spark, enumerate(map(" ".join, post_tokens)), "id bigint, text string"
    )
    rows = [
        (body, *entry)
        for body, terms in terms_by_body.items()
        for entry in terms.items()
    ]
    terms = create_df(spark, rows, "body string, term string, is_core boolean")
    assert_rows_equal(compare_term_sets(posts, terms, hub_bodies), expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark, like_large_data):
    df = spark.range(500).selectExpr("id", "id % 3 AS tie")
    numbered_df = number_rows(df, [F.desc("tie"), "id"], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows_equal(
        numbered_df,
        [
            (i, i % 3, n)
            for n, i in enumerate(sorted(range(500), key=lambda i: -(i % 3)))
        ],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 2, "place"
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_propagate_values_handles_skewed_source_node(spark):
    neighbors = [f"w{i}" for i in range(40)]
    edges = [("hub", word) for word in neighbors] + [
        (word, "hub") for word in neighbors
    ]
    original_conf = spark.conf.getAll
    result_df = propagate_values(
        create_df(spark, edges, "source string, word string"),
        create_df(spark, [("hub", 1)], "word string, value bigint"),
        lambda messages_df: messages_df.groupBy("word").agg(
            F.sum("value").alias("value")
        ),
        passes=7,
    )
    assert_rows_equal(result_df, [(word, 40**3) for word in neighbors])
    assert spark.conf.getAll == original_conf
