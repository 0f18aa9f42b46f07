"""Tests for parsing raw payloads and lines. The malformed inputs are synthetic test data."""

import json
import random

import pytest
from pyspark.sql import functions as F

from nearsay.functions.geo import FEED_REGION, Region, in_region
from nearsay.operators import lines, statuses
from nearsay.operators.registry import get_current_registrations
from nearsay.sources import schemas
from nearsay.sources.topics import (
    KafkaTopic,
    ParquetFolder,
    TextFolder,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import assert_rows_equal, at, create_df, status_json

EXPECTED_KINDS = {
    '{"id":9223372036854775807}': "status",
    ' {"id" : -1}\r\n': "status",
    '{"id":1,"delete":"a field of another type"}': "status",
    '{"id":9223372036854775808}': "other",
    '{"id":"12"}': "other",
    '{"id":1.0}': "other",
    '{"user":{"id":1}}': "other",
    '{"a":1,"a":2}': "other",
    '{"id":1} x': "broken",
    '{"id":1}{"id":2}': "broken",
    '{"id":1},{"id":2}': "broken",
    '{"id":1}]': "broken",
    '[{"id":1}]': "broken",
    "{'id':1}": "broken",
    '{"id":1,}': "broken",
    '{"id":1,"x":NaN}': "broken",
    '{"id":1,"x":"raw\ttab"}': "broken",
    '{"id":1,"user":{"name":tru},"lang":"en"}': "broken",
    '{"id":1,"user":{"name":"cut"}': "broken",
    '{"id":1,"lang":"en","text":"car"}],"x":[1': "broken",
    '{"id":2,"lang":"en","text":"car"}],"closed":true} junk': "broken",
    '{"delete":{"status":{"id":3}}}],"x":[': "broken",
    '{"id":1},{"seal":0}]} junk': "broken",
    '{"id":1}],"values":[{"id":2}': "broken",
    '],"x":1,"values":[{"id":2}': "broken",
    '{"id":1,"seal":"a field of its own"}': "status",
    '""': "broken",
    "null": "broken",
    None: "broken",
}


def test_only_valid_json_objects_with_integer_id_are_statuses(spark):
    decoded_df = statuses.to_typed_rows(
        create_df(spark, enumerate(EXPECTED_KINDS), schemas.MESSAGES)
    )
    assert_rows_equal(
        decoded_df.select("seq", "kind"), enumerate(EXPECTED_KINDS.values())
    )


def test_decode_matches_strict_parser_on_truncated_and_spliced_payloads(spark):
    # The payloads are corrupted on purpose.
    valid_payloads = [
        '{"id":1,"text":"a","user":{"name":"b"}}',
        '{"entities":{"hashtags":[{"text":"c"}]}}',
        "{}",
    ]
    fragments = [
        "",
        " ",
        "]",
        "}",
        "]}",
        ",",
        "[",
        "{",
        '"',
        '],"x":[',
        '],"values":[',
        ',"user":[1]',
        "null",
    ]
    rng, payloads = random.Random(0), []
    for _ in range(4000):
        first, second = rng.choices(valid_payloads, k=2)
        prefix_end = rng.choice([len(first), rng.randrange(len(first))])
        suffix_start = rng.randrange(len(second))
        suffix = rng.choice([first[prefix_end:], second, second[suffix_start:]])
        payloads.append(
            first[:prefix_end] + "".join(rng.choices(fragments, k=2)) + suffix
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    decoded_df = statuses.decode(
        create_df(spark, enumerate(payloads), schemas.MESSAGES)
    )
    assert_rows_equal(
        decoded_df.selectExpr("payload", "reason IS NULL"),
        zip(payloads, map(is_json_object, payloads)),
    )


def test_to_documents_flattens_english_statuses(spark):
    hashtags = {"hashtags": [{"text": "a"}, {}, None, {"text": "b"}]}
    payloads = [
        status_json(746000000000000001, " hi ", user={"name": "A"}, entities=hashtags),
        status_json(2, None, retweeted_status={"id": 9, "lang": "es", "text": "hola"}),
        *(
            status_json(3, "hi", lang, user={"lang": "en"})
            for lang in ("es", "EN", None)
        ),
    ]
    documents_df = statuses.to_documents(
        statuses.decode(create_df(spark, enumerate(payloads), schemas.MESSAGES))
    )
    assert_rows_equal(
        documents_df,
        [(0, 746000000000000001, " hi ", "A", "a# b"), (1, 2, None, None, "")],
    )


def test_in_region_prefers_point_over_place(spark):
    place = [[[-100.0, 28.0], [-96.0, 32.0]]]
    cases = [
        ([-74.0, 40.7], None, True),
        ([-126.5625, 30.448674], None, True),
        ([-122.3, 47.6], None, False),
        (None, place, True),
        ([-98.0], place, True),
        ([-98.0, 29.0], place, False),
        (None, [[[-100.0, 28.0], [-96.0, None]]], False),
        (None, [[]], None),
        (None, None, None),
    ]
    df = create_df(
        spark, cases, "point array<double>, rings array<array<array<double>>>"
    )
    assert_rows_equal(df.select("*", in_region(FEED_REGION, "point", "rings")), cases)
    with pytest.raises(ValueError):
        Region(west=10, south=0, east=-10, north=5)


def test_parse_query_messages(spark):
    valid = [("q:car", "q", "car"), ("q:a:b", "q", "a"), ("q: Car", "q", " Car")]
    invalid = [
        (None, "empty"),
        ("x", "no_delimiter"),
        (":", "empty_key"),
        ("q:", "empty_body"),
    ]
    invalid += [("q::x", "empty_body")]
    messages_df = create_df(
        spark, [(0, case[0]) for case in valid + invalid], schemas.MESSAGES
    )
    parsed_df = lines.parse_query_messages(messages_df)
    assert_rows_equal(lines.accepted(parsed_df).drop("seq"), valid)
    assert_rows_equal(
        lines.rejected(parsed_df, "topic").select("raw_text", "reason"), invalid
    )


def test_parse_synonym_lines(spark):
    valid = [
        ("Car;Auto,VEHICLE", "car", ["auto", "vehicle"]),
        ("a;b;c, d", "a", ["b;c", " d"]),
    ]
    valid += [("w;a,,b,a,", "w", ["a", "b"]), ("w;,\n", "w", ["\n"])]
    invalid = [("nothing", "no_delimiter"), (";a", "empty_key"), ("w;,,", "empty_body")]
    parsed_df = lines.parse_synonym_lines(
        create_df(spark, valid + invalid, "line string")
    )
    assert_rows_equal(lines.accepted(parsed_df), valid)
    assert_rows_equal(
        parsed_df.filter("reason IS NOT NULL").select("line", "reason"), invalid
    )


def test_parse_keyed_lines(spark):
    valid = [("42:Time: 5pm", "42", ["time", "5pm"]), (":", "", [])]
    parsed_df = lines.parse_keyed_lines(
        create_df(spark, [*valid, ("42",)], "line string")
    )
    assert_rows_equal(lines.accepted(parsed_df), valid)


def test_open_topic_parses_addresses():
    assert open_topic("kafka://a:9092,b:9092/posts") == KafkaTopic(
        "a:9092,b:9092", "posts"
    )
    assert open_topic("text:hdfs:///archive") == TextFolder("hdfs:///archive")
    assert open_topic("hdfs:///posts") == ParquetFolder("hdfs:///posts")
    with pytest.raises(ValueError):
        open_topic("kafka://no-topic")


def test_kafka_records_round_trip_through_declared_schema(spark):
    payload = '{"subscriber":7,"query_id":"café","action":"subscribe"}'
    kafka_schema = "value binary, partition int, offset bigint, timestamp timestamp"
    records_df = create_df(spark, [(payload.encode(), 3, 2, at(5))], kafka_schema)

    messages_df = from_kafka_records(records_df, schemas.STATUS_MESSAGES)
    seq = messages_df.first().seq
    assert_rows_equal(messages_df, [(seq, 3, 2, at(5), payload)])
    events_df = from_kafka_records(records_df, schemas.SUBSCRIPTION_EVENTS)
    assert_rows_equal(events_df, [(seq, at(5), 7, "café", "subscribe")])
    assert_rows_equal(to_kafka_records(messages_df), [(None, payload)])
    assert_rows_equal(
        to_kafka_records(messages_df.withColumn("key", F.lit("k"))), [("k", payload)]
    )


def test_keeps_latest_kafka_record_across_and_within_partitions(spark):
    rows = [(b"q:old", 0, 900, at(0)), (b"q:new", 1, 5, at(3600))]
    rows += [(b"r:old", 2, 7, at(9)), (b"r:new", 2, 8, at(9))]
    records_df = create_df(
        spark, rows, "value binary, partition int, offset bigint, timestamp timestamp"
    )
    current_df = get_current_registrations(
        from_kafka_records(records_df, schemas.MESSAGES)
    )
    assert_rows_equal(current_df.drop("seq"), [("q", "new"), ("r", "new")])
