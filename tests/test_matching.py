"""Example-based and property-based tests for query expansion and matching."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearsay.operators import delivery, matching
from nearsay.operators.dictionary import build_file_dictionary
from nearsay.operators.expansion import expand, expand_multi_hop
from nearsay.operators.overlap import find_overlapping_query_pairs
from nearsay.sources import schemas
from tests.support import assert_rows_equal, at, create_df

POSTS_SCHEMA = "id bigint, text string"


def test_expanded_queries_match_posts_by_synonym(spark):
    lines = [
        "car;auto,cars,vehicle,racecar,truck",
        "happy;glad, joyful,unhappy",
        "nyc;new_york",
    ]
    dictionary_df = build_file_dictionary(
        create_df(spark, [(0, at(0), line) for line in lines], schemas.SYNONYM_LINES)
    )
    expected = [
        ("q1", "car", ["car", "auto", "truck", "vehicle"]),
        ("q2", "happy", ["happy", " joyful", "glad"]),
        ("q3", "zebra", ["zebra"]),
        ("q4", "Car", ["Car"]),
        ("q5", "nyc", ["nyc", "new_york"]),
        ("q6", "new york", ["new york"]),
    ]
    registry_df = expand(
        create_df(spark, expected, "query_id string, body string"), dictionary_df
    )
    assert_rows_equal(registry_df, expected)

    texts = [
        "My CAR is a great auto",
        "Two cars and a racecar",
        "So glad about the #truck",
    ]
    texts += ["joyful in New York", "the car's zebra stripes", "#new_york bound"]
    matches_df = matching.match_with_exact_flag(
        create_df(spark, enumerate(texts, 1), POSTS_SCHEMA), registry_df
    )
    synonym_matches = [(3, "q1", False), (3, "q2", False), (6, "q5", False)]
    assert_rows_equal(matches_df, [(1, "q1", True), (5, "q3", True), *synonym_matches])


WORD = st.sampled_from(["a", "b", "c", "é", "A", ""])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(WORD), min_size=3),
    st.lists(st.lists(WORD | st.none()), min_size=3),
)
def test_post_matches_query_on_any_shared_term(spark, texts, term_lists):
    posts_df = create_df(spark, enumerate(map(" ".join, texts)), POSTS_SCHEMA)
    queries = [(f"q{i}", terms) for i, terms in enumerate(term_lists)]
    expected = [
        (post_id, query_id)
        for post_id, words in enumerate(texts)
        for query_id, terms in queries
        if any(word and word.lower() in terms for word in words)
    ]
    assert_rows_equal(
        matching.match(posts_df, create_df(spark, queries, schemas.STANDING_QUERIES)),
        expected,
    )


def test_last_token_of_large_post_matches_last_term_of_large_query(spark):
    size = 200_000
    posts_df = create_df(
        spark, [(1, " ".join(f"w{i}" for i in range(size)) + " needle")], POSTS_SCHEMA
    )
    registry_df = create_df(
        spark,
        [("q", [*(f"t{i}" for i in range(size)), "needle"])],
        schemas.STANDING_QUERIES,
    )
    assert_rows_equal(
        matching.explain(posts_df, registry_df),
        [("q", 1, False, 1, "needle", size + 1)],
    )


def test_tokenizers_differ_on_numbers_and_unspaced_scripts(spark):
    posts_df = create_df(
        spark, [(1, "1,000 cars"), (2, "日本"), (3, None)], POSTS_SCHEMA
    )
    queries = [(term, [term, None]) for term in ("1,000", "000", "cars", "本")] + [
        ("either", ["日", "日本"])
    ]
    expected = [
        ("1,000", 1, "unicode"),
        ("000", 1, "simple"),
        ("cars", 1, "both"),
        ("本", 2, "unicode"),
    ]
    result_df = matching.compare_tokenizers(
        posts_df, create_df(spark, queries, schemas.STANDING_QUERIES)
    )
    assert_rows_equal(result_df, [*expected, ("either", 2, "both")])


def test_phrase_matches_may_overlap_but_must_be_contiguous(spark):
    posts_df = create_df(
        spark,
        [(1, "Go, go_go GO!"), (2, "a b x b c"), (3, "x " * 5000 + "a-b c")],
        POSTS_SCHEMA,
    )
    registry_df = create_df(
        spark, [("q", ["go go go", "A_b_c", "go"])], schemas.STANDING_QUERIES
    )
    assert_rows_equal(
        matching.match_phrases(posts_df, registry_df),
        [("q", "go go go", 1, 2), ("q", "A_b_c", 3, 1)],
    )


def test_hop_count_and_strength_may_come_from_different_paths(spark):
    pairs = [
        ("a", "c", 0.5),
        ("a", "ax", 1.0),
        ("ax", "c", 0.9),
        ("c", "d", 0.9),
        ("d", "e", 0.9),
    ]
    pairs += [("e", "f", 1.0), ("c", "a", 1.0)]
    result_df = expand_multi_hop(
        create_df(spark, [("q", "a")], "query_id string, body string"),
        create_df(spark, pairs, schemas.SYNONYM_PAIRS),
    )
    assert_rows_equal(
        result_df,
        [
            ("q", "a", 0, 1.0),
            ("q", "c", 1, 0.9),
            ("q", "d", 3, 0.81),
            ("q", "e", 4, 0.729),
        ],
    )


@pytest.mark.parametrize("threshold", [0.2, 2 / 3, 1.0])
def test_overlap_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    texts = ["".join(words) for words in combinations("abcdef", 2)] + [
        "a",
        "a",
        "g",
        "gh",
    ]
    queries = [
        "".join(terms) for size in (1, 2, 3) for terms in combinations("abcgh_", size)
    ]
    matches = {
        query: {i for i, text in enumerate(texts) if set(text) & set(query)}
        for query in queries
    }
    expected = [
        (a, b, shared_count, shared_count / len(matches[a] | matches[b]))
        for a, b in combinations(sorted(queries), 2)
        if (shared_count := len(matches[a] & matches[b]))
        and shared_count / len(matches[a] | matches[b]) >= threshold
    ]
    posts_df = create_df(spark, enumerate(map(" ".join, texts)), POSTS_SCHEMA)
    registry_df = create_df(
        spark, [(query, list(query)) for query in queries], schemas.STANDING_QUERIES
    )
    assert_rows_equal(
        find_overlapping_query_pairs(posts_df, registry_df, threshold), expected
    )


def test_feed_keeps_latest_100_matches_across_queries(spark):
    rows = [(i, "car" if i % 3 else "car bus", at(i // 2)) for i in range(300)]
    registry_df = create_df(
        spark, [("car", ["car"]), ("bus", ["bus"])], schemas.STANDING_QUERIES
    )
    subscriptions_df = create_df(
        spark, [(1, "car"), (1, "bus")], "subscriber bigint, query_id string"
    )
    latest = delivery.newest_matches(
        create_df(spark, rows, f"{POSTS_SCHEMA}, created_at timestamp"), registry_df
    )
    feed_df = delivery.feeds(latest, subscriptions_df)
    latest = [
        (i, word) for i, text, _ in reversed(rows) for word in sorted(text.split())
    ][:100]
    assert_rows_equal(
        feed_df.select("entry_no", "id", "query_id"),
        [(n, *entry) for n, entry in enumerate(latest, 1)],
    )


def test_query_body_matches_only_within_validity_intervals(spark):
    posts_df = create_df(
        spark,
        [(n, "car bus", at(n)) for n in range(6)],
        f"{POSTS_SCHEMA}, created_at timestamp",
    )
    intervals = [("car", at(1), at(2)), ("car", at(2), at(3)), ("bus", at(4), None)]
    versions_df = create_df(
        spark, intervals, "body string, valid_from timestamp, valid_to timestamp"
    )
    candidates_df = matching.match_active_bodies(
        posts_df, versions_df, create_df(spark, [], schemas.SYNONYM_PAIRS)
    )
    assert_rows_equal(
        candidates_df.select("body", "id"),
        [("car", 1), ("car", 2), ("bus", 4), ("bus", 5)],
    )


def test_routing_matches_only_subscribed_queries(spark, monkeypatch):
    match_results = []

    def spy_match(posts_df, registry_df):
        match_results.append(matching.match(posts_df, registry_df))
        return match_results[-1]

    monkeypatch.setattr(delivery, "match", spy_match)
    posts_df = create_df(
        spark, [(1, "car", at(5))], f"{POSTS_SCHEMA}, created_at timestamp"
    )
    registry_df = create_df(
        spark, [(f"q{n}", ["car"]) for n in range(50)], schemas.STANDING_QUERIES
    )
    schema = (
        "subscriber bigint, query_id string, valid_from timestamp, valid_to timestamp"
    )
    routed_df = delivery.route_to_subscribers(
        posts_df, registry_df, create_df(spark, [(7, "q3", at(0), None)], schema)
    )
    assert_rows_equal(routed_df, [(7, "q3", 1, at(5))])
    assert [matches_df.count() for matches_df in match_results] == [1]
