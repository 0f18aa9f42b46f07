"""Integration tests for the streaming service, using synthetic posts."""

import itertools

import pytest

from nearsay import layouts
from nearsay.functions.text import TOKEN_PATTERN
from nearsay.operators.activity import find_adjacent_runs
from nearsay.plans import streams
from nearsay.sources import schemas
from nearsay.sources.topics import ParquetFolder
from nearsay.streaming import matching
from nearsay.streaming.activity import start_match_bursts, start_trending_queries
from nearsay.streaming.delivery import start_subscriber_feeds
from nearsay.streaming.feed import start_topic_monitor
from nearsay.streaming.registration import (
    start_registration,
    start_subscription_requests,
)
from nearsay.streaming.service import start_event_time_service, start_live_service
from nearsay.streaming.upkeep import start_dictionary_loads
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    status_json,
    write_file,
    write_inputs,
)


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that atomically publishes rows to a file-based topic as a single file."""
    file_counter = itertools.count()

    def publish(topic, schema, *rows):
        filename = f"{next(file_counter)}.parquet"
        write_file(tmp_path / topic / f"_{filename}", rows, schema)
        (tmp_path / topic / f"_{filename}").rename(tmp_path / topic / filename)
        return str(tmp_path / topic)

    return publish


@pytest.fixture
def car_registry(spark, tmp_path):
    return write_file(
        tmp_path / "registry.parquet", [("q", ["car"])], schemas.STANDING_QUERIES
    )


def create_car_posts(*seconds):
    return [
        {"id": second, "created_at": at(second), "text": "car", "lang": "en"}
        for second in seconds
    ]


def test_queries_apply_from_next_batch_and_retain_original_expansion(
    spark, tmp_path, send
):
    dictionary = layouts.DICTIONARY.at(spark, tmp_path / "dictionary")
    dictionary.append(
        create_df(
            spark, [("car", "auto", 1.0), ("happy", "glad", 1.0)], schemas.SYNONYM_PAIRS
        )
    )
    seq = itertools.count()
    topics = send("queries", schemas.MESSAGES), send("posts", schemas.MESSAGES)
    paths = dictionary.path, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    trigger_intervals = {
        "query_interval": "50 milliseconds",
        "post_interval": "50 milliseconds",
    }
    registration_job, delivery_job, publish_job = start_live_service(
        spark, *topics, *paths, **trigger_intervals
    )

    def register_queries(*payloads):
        send(
            "queries", schemas.MESSAGES, *((next(seq), payload) for payload in payloads)
        )
        registration_job.processAllAvailable()

    def send_posts(texts_by_id):
        send(
            "posts",
            schemas.MESSAGES,
            *((next(seq), status_json(*entry)) for entry in texts_by_id.items()),
        )
        delivery_job.processAllAvailable()

    try:
        send_posts({10: "an auto"})
        register_queries("q1:car", "q2:car")
        dictionary.append(
            create_df(spark, [("car", "sedan", 1.0)], schemas.SYNONYM_PAIRS)
        )
        send_posts({11: "an auto", 12: "a sedan"})
        register_queries("q1:happy", "q3:car", *(f"z{i}:zebra" for i in range(50)))
        send_posts({13: "an auto", 14: "glad", 15: "zebra", 16: "a sedan"})
    finally:
        registration_job.stop()
        delivery_job.stop()
        publish_job.stop()
    start_live_service(spark, *topics, *paths, drain=True)[-1].awaitTermination()

    expected = [("q1", 11), ("q2", 11), ("q2", 13), ("q3", 13), ("q1", 14), ("q3", 16)]
    expected += [(f"z{i}", 15) for i in range(50)]
    deliveries = layouts.DELIVERIES.at(spark, tmp_path / "out/deliveries")
    assert_rows_equal(deliveries.read().select("query_id", "id"), expected)
    documents_df = layouts.DOCUMENTS.at(spark, tmp_path / "out/store").read()
    assert_rows_equal(
        documents_df.select("id", "matched_queries"),
        zip(range(10, 17), [0, 2, 0, 2, 1, 50, 1]),
    )

    published_df = spark.read.parquet(f"{tmp_path}/out/channels").filter("key = 'q1'")
    assert_rows_equal(published_df.select("payload"), [("an auto",), ("glad",)])


def test_subscribe_requests_update_registry(spark, tmp_path, send):
    events = [(1, at(0), 7, "car", "subscribe"), (2, at(1), 7, "bus", "unsubscribe")]
    events += [(3, at(2), 7, "", "subscribe")]
    requests = send("requests", schemas.SUBSCRIPTION_EVENTS, *events)
    topic = f"{tmp_path}/topic"
    dictionary = write_file(
        tmp_path / "pairs.parquet", [("car", "auto", 1.0)], schemas.SYNONYM_PAIRS
    )
    registry = f"{tmp_path}/registry"
    quarantine = f"{tmp_path}/quarantine"

    start_subscription_requests(
        spark, requests, topic, f"{tmp_path}/a", drain=True
    ).awaitTermination()
    job = start_registration(
        spark, topic, dictionary, registry, quarantine, f"{tmp_path}/b", drain=True
    )
    job.awaitTermination()

    assert_rows_equal(
        layouts.REGISTRY.at(spark, registry).read(), [("car", ["car", "auto"], 1)]
    )
    rejected_df = layouts.QUARANTINE.at(spark, quarantine).read()
    assert_rows_equal(rejected_df, [("query_messages", 3, "empty_key", ":", None)])


def test_late_post_merges_two_bursts(spark, tmp_path, send, car_registry):
    def ingest_and_read_bursts(*seconds):
        statuses = send("statuses", schemas.STATUSES, *create_car_posts(*seconds))
        paths = f"{tmp_path}/runs", f"{tmp_path}/bursts", f"{tmp_path}/checkpoint"
        job = start_match_bursts(
            spark, statuses, car_registry, *paths, least_posts=2, drain=True
        )
        job.awaitTermination()
        return layouts.MATCH_RUNS.at(spark, tmp_path / "bursts").read()

    separate_bursts = [("q", at(0), at(600), 2), ("q", at(1800), at(1801), 2)]
    assert_rows_equal(ingest_and_read_bursts(0, 600, 1800, 1801, 2402), separate_bursts)
    assert_rows_equal(ingest_and_read_bursts(1200, 0), [("q", at(0), at(1801), 5)])


def test_late_posts_remove_query_from_next_hour_trends(
    spark, tmp_path, send, car_registry
):
    def ingest_and_read_trends(*seconds):
        statuses = send("statuses", schemas.STATUSES, *create_car_posts(*seconds))
        paths = f"{tmp_path}/counts", f"{tmp_path}/trends", f"{tmp_path}/checkpoint"
        start_trending_queries(
            spark, statuses, car_registry, *paths, drain=True
        ).awaitTermination()
        trends_df = layouts.TRENDS.at(spark, tmp_path / "trends").read()
        return trends_df.selectExpr("hour_start", "inline(leaders)")

    assert_rows_equal(ingest_and_read_trends(3600), [(at(3600), 1, "q", 1, 0)])
    assert_rows_equal(ingest_and_read_trends(10), [(at(0), 1, "q", 1, 0)])


def test_new_text_files_update_dictionary(spark, tmp_path):
    dictionary = layouts.DICTIONARY.at(spark, tmp_path / "dictionary")
    dictionary.replace(
        create_df(
            spark, [("car", "auto", 0.5), ("car", "bus", 0.25)], schemas.SYNONYM_PAIRS
        )
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files/new.txt").write_text(
        "Car;Auto,Café\nno delimiter\n", encoding="utf-8"
    )
    paths = (
        dictionary.path,
        f"{tmp_path}/loads",
        f"{tmp_path}/quarantine",
        f"{tmp_path}/checkpoint",
    )
    start_dictionary_loads(
        spark, f"text:{tmp_path}/files", *paths, drain=True
    ).awaitTermination()
    assert_rows_equal(
        dictionary.read(),
        [("car", "auto", 1.0), ("car", "bus", 0.25), ("car", "café", 1.0)],
    )
    rejected_df = layouts.QUARANTINE.at(spark, tmp_path / "quarantine").read()
    assert_rows_equal(
        rejected_df.selectExpr("record_id", "raw_text", "right(file, 7)"),
        [(1, "no delimiter", "new.txt")],
    )


def test_jobs_fail_fast_on_missing_dictionary_path(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in "abcde"]
    for start_job in (start_registration, start_live_service, start_event_time_service):
        with pytest.raises(FileNotFoundError):
            start_job(spark, *paths, drain=True)


def test_resumed_feed_reflects_subscription_changes(spark, tmp_path):
    posts = [
        *create_car_posts(1),
        {"id": 2, "created_at": at(2), "text": "bus", "lang": "en"},
    ]
    data_dir = write_inputs(
        tmp_path, statuses=posts, standing_queries=[("car", ["car"]), ("bus", ["bus"])]
    )

    def run_feed_stream(*subscriptions):
        events = [
            (seq, at(0), *subscription, "subscribe")
            for seq, subscription in enumerate(subscriptions)
        ]
        write_file(
            tmp_path / "subscription_events.parquet",
            events,
            schemas.SUBSCRIPTION_EVENTS,
        )
        return streams.stream_subscriber_feeds(
            spark, data_dir, f"{tmp_path}/out"
        ).select("subscriber", "text")

    for subscriptions in (
        [(7, "car"), (8, "car"), (9, "car")],
        [(7, "bus"), (9, "car")],
        [(7, "car"), (7, "bus")],
    ):
        assert_rows_equal(run_feed_stream(*subscriptions), subscriptions)


def test_feeds_deduplicate_resent_posts_without_state_store(
    spark, tmp_path, send, car_registry
):
    subscriptions = layouts.SUBSCRIPTIONS.at(spark, tmp_path / "subscriptions")
    paths = subscriptions.path, f"{tmp_path}/feeds", f"{tmp_path}/checkpoint"
    for subscriber, seconds in enumerate(
        [[*range(120), 119, 119], [0, 19, *range(60, 120)]]
    ):
        subscriptions.append(
            create_df(spark, [(subscriber, "q", 0, True)], layouts.SUBSCRIPTIONS.schema)
        )
        statuses = send("statuses", schemas.STATUSES, *create_car_posts(*seconds))
        start_subscriber_feeds(
            spark, statuses, car_registry, *paths, drain=True
        ).awaitTermination()
    feeds_df = (
        layouts.FEEDS.at(spark, tmp_path / "feeds")
        .read()
        .select("subscriber", "entry_no", "id")
    )
    assert_rows_equal(
        feeds_df,
        [(subscriber, n, 120 - n) for subscriber in (0, 1) for n in range(1, 101)],
    )
    assert not (tmp_path / "checkpoint/state").exists()


def test_batch_reads_only_latest_versions_of_candidate_queries(
    spark, tmp_path, monkeypatch, any_join_strategy
):
    monkeypatch.setattr(matching, "SMALL_REGISTRY_BYTES", 0)
    registry = layouts.REGISTRY.at(spark, tmp_path)
    registry.append(
        spark.range(1000).selectExpr(
            "string(id) AS query_id", "array('w' || id) AS terms"
        )
    )
    registry.append(
        create_df(
            spark, [("1", ["other"], 5), ("900", ["w2"], 6)], layouts.REGISTRY.schema
        )
    )
    posts_df = create_df(spark, [(0, "W1 w2")], "id bigint, text string")
    candidates_df = matching.read_candidate_queries(posts_df, registry, TOKEN_PATTERN)
    assert_rows_equal(
        candidates_df.drop("seq"), [("1", ["other"]), ("2", ["w2"]), ("900", ["w2"])]
    )


def test_late_post_reopens_only_adjacent_runs_of_same_query(spark):
    stored_runs = [
        ("q", at(0), at(100), 2),
        ("q", at(5000), at(5000), 1),
        ("r", at(0), at(100), 2),
    ]
    new_runs = [("q", at(700), at(700), 1), ("q", at(9000), at(9000), 1)]
    assert_rows_equal(
        find_adjacent_runs(
            *(
                create_df(spark, rows, layouts.MATCH_RUNS.schema)
                for rows in (stored_runs, new_runs)
            )
        ),
        stored_runs[:1],
    )


def test_monitor_reports_each_batch_and_does_not_treat_new_checkpoint_as_replay(
    spark, tmp_path, send
):
    send(
        "topic", schemas.STATUS_MESSAGES, (1, 0, 5, at(0), None), (2, 0, 9, at(1), "x")
    )
    topic = ParquetFolder(
        send("topic", schemas.STATUS_MESSAGES, (3, 0, 2, at(2), "x")), files_per_batch=1
    )
    other_topic = send("other", schemas.STATUS_MESSAGES, (4, 0, 11, at(3), "x"))
    flow_dir = f"{tmp_path}/flow"
    batches_dir = f"{tmp_path}/batches"
    start_topic_monitor(
        spark, topic, flow_dir, batches_dir, f"{tmp_path}/a", drain=True
    ).awaitTermination()
    start_topic_monitor(
        spark, other_topic, flow_dir, batches_dir, f"{tmp_path}/b", drain=True
    ).awaitTermination()
    assert_rows_equal(
        layouts.BATCH_SIZES.at(spark, batches_dir).read().select("records"),
        [(2,), (1,), (1,)],
    )
    assert_rows_equal(
        layouts.TOPIC_FLOW.at(spark, flow_dir).read(), [(0, at(0), 4, 2, 11)]
    )
