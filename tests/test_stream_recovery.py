"""Test that stream output is unaffected by input order, batch boundaries, restarts and failed writes."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nearsay.plans import streams
from nearsay.plans.streams_sql import DELIVERED_MESSAGES
from nearsay.sources import files
from nearsay.streaming.runner import for_each_batch, read_deduplicated_post_stream
from tests.statements import STATEMENTS
from tests.support import assert_equals_sql, collect_sorted_rows, run_sql

STREAMED_TABLES = {
    streams.stream_subscribe_to_delivery: ["subscription_events", "status_messages"],
    streams.stream_match_bursts: ["statuses"],
    streams.stream_trending_queries: ["statuses"],
    streams.stream_subscriber_feeds: ["statuses"],
    streams.stream_store_and_deliver: ["status_messages"],
    streams.stream_publish_deliveries: ["status_messages"],
    streams.stream_deliver_once: ["status_messages"],
    streams.stream_match_rates: ["statuses"],
    streams.stream_index_updates: ["statuses"],
    streams.stream_register_queries: ["query_messages"],
    streams.stream_dictionary_loads: ["synonym_lines"],
    streams.stream_region_feed_to_topic: ["status_messages"],
    streams.stream_topic_record_counts: ["status_messages"],
    streams.stream_subscription_requests: ["subscription_events"],
    streams.stream_subscription_state: ["subscription_events"],
}
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def failing_outputs():
    """Fail each table's next append twice under the registered directories: before and after the rename."""
    failures, original_rename = {}, files.rename

    def rename_or_fail(spark, staging_path, target_path):
        table_dir = Path(target_path).parent
        failure_counts = next(
            (failures[parent] for parent in table_dir.parents if parent in failures),
            None,
        )
        if (
            failure_counts is None
            or "write=append." not in target_path
            or failure_counts[table_dir] == 2
        ):
            return original_rename(spark, staging_path, target_path)
        if failure_counts[table_dir]:
            original_rename(spark, staging_path, target_path)
        failure_counts[table_dir] += 1
        raise OSError("staged failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "rename", rename_or_fail)
        patch.setattr("nearsay.sources.store.MOST_WRITES_TO_FOLD", 2)
        yield failures


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_handles_out_of_order_input_and_write_failures(
    request, side_by_side, failing_outputs, awkward_dir, tmp_path_factory, query
):
    root = tmp_path_factory.mktemp("streams")

    def check(spark, query):
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        streamed_files = [f"{name}.parquet" for name in STREAMED_TABLES[query]]
        data_dir = root / query.__name__ / "data"
        output_dir = root / query.__name__ / "output"
        shutil.copytree(
            awkward_dir, data_dir, ignore=shutil.ignore_patterns(*streamed_files)
        )
        for batch_index in range(NUM_BATCHES):
            for name in streamed_files:
                table = pq.read_table(Path(awkward_dir, name))
                shuffled_indices = np.random.default_rng(0).permutation(len(table))
                (data_dir / name).mkdir(exist_ok=True)
                batch = table.take(shuffled_indices[batch_index::NUM_BATCHES])
                pq.write_table(batch, data_dir / name / f"{batch_index}.parquet")
            if batch_index == 1:
                failing_outputs[output_dir] = Counter()
            result_df = retry_on_injected_failure(
                lambda: query(spark, str(data_dir), str(output_dir))
            )
        assert failing_outputs[output_dir] == {
            path.parent: 2 for path in output_dir.rglob("write=append.*")
        }
        if query is streams.stream_deliver_once:
            assert_delivered_once(result_df, awkward_dir)
        else:
            assert_equals_sql(result_df, STATEMENTS[query], awkward_dir)

    side_by_side(request, check)


def test_sample_statuses_are_delivered_once(spark, sample_dir):
    assert_delivered_once(streams.stream_deliver_once(spark, sample_dir), sample_dir)


def test_batch_deduplication_is_consistent_after_cached_block_loss(
    spark, awkward_dir, tmp_path
):
    results = []

    def read_before_and_after_eviction(batch_df, label):
        results.append(collect_sorted_rows(batch_df.select("id")))
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        results.append(collect_sorted_rows(batch_df.select("id")))

    posts_df = read_deduplicated_post_stream(spark, f"{awkward_dir}/statuses.parquet")
    for_each_batch(
        posts_df, read_before_and_after_eviction, str(tmp_path), drain=True
    ).awaitTermination()
    assert (
        results
        == [
            collect_sorted_rows(
                run_sql(
                    "SELECT DISTINCT id FROM statuses WHERE lang = 'en'", awkward_dir
                )
            )
        ]
        * 2
    )


def retry_on_injected_failure(job):
    while True:
        try:
            return job()
        except (StreamingQueryException, OSError) as error:
            if "staged failure" not in str(error):
                raise


def assert_delivered_once(result_df, data_dir):
    candidates = collect_sorted_rows(
        run_sql(DELIVERED_MESSAGES, data_dir).select(["query_id", "id", "seq"])
    )
    delivered = collect_sorted_rows(result_df)
    assert set(delivered) <= set(candidates)
    assert sorted(row[:2] for row in delivered) == sorted(
        {row[:2] for row in candidates}
    )
