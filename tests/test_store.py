import shutil
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.session import run_concurrently
from nearsay.sources import files, schemas, store
from nearsay.sources.scratch import new_scratch_path, get_scratch_root
from tests.support import assert_rows_equal, create_df, write_file


@pytest.fixture
def table(spark, tmp_path):
    return layouts.DICTIONARY.at(spark, tmp_path / "a table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, schemas.SYNONYM_PAIRS)


def test_missing_table_reads_as_empty_unless_required(table):
    assert_rows_equal(table.read(), [])
    with pytest.raises(FileNotFoundError):
        table.require()


def test_upserts_over_plain_parquet_keep_latest_record(table, pairs):
    write_file(
        Path(table.path, "old.parquet"),
        [("a", "b", 0.9), ("x", "y", 0.9)],
        schemas.SYNONYM_PAIRS,
    )
    table.append(pairs(("a", "b", 0.5), ("a", "c", 0.5))).append(pairs(("a", "c", 0.1)))
    assert_rows_equal(table.read(), [("a", "b", 0.5), ("a", "c", 0.1), ("x", "y", 0.9)])
    assert_rows_equal(table.read(lambda df: df.filter("word = 'x'")), [("x", "y", 0.9)])


def test_labeled_append_is_idempotent_after_compaction(table, pairs):
    table.append(pairs(("a", "b", 0.5)), "load-1").compact().append(
        pairs(("a", "b", 0.9)), "load-1"
    )
    assert_rows_equal(table.read(), [("a", "b", 0.5)])
    with pytest.raises(ValueError):
        table.append(pairs(), "../elsewhere")


def test_failed_replace_leaves_table_readable(table, pairs):
    original_df = table.replace(pairs(("a", "b", 0.5))).read()
    with pytest.raises(Exception, match="staged failure"):
        table.replace(
            original_df.withColumn(
                "score", F.raise_error("staged failure").cast("double")
            )
        )
    assert_rows_equal(table.read(), [("a", "b", 0.5)])
    assert_rows_equal(table.replace(pairs(("c", "d", 1.0))).read(), [("c", "d", 1.0)])
    assert_rows_equal(original_df, [("a", "b", 0.5)])


def test_upserts_trigger_compaction_without_deleting_files(table, pairs, monkeypatch):
    monkeypatch.setattr(store, "MOST_WRITES_TO_FOLD", 2)
    for score in (0.1, 0.2, 0.3):
        assert table.superseded() == []
        table.append(pairs(("a", "b", score)))
    assert_rows_equal(table.read(), [("a", "b", 0.3)])
    assert len(table.superseded()) == 3
    assert len(list(Path(table.path).glob("write=*/_SUCCESS"))) == 4


def test_minor_compaction_skips_large_write_and_preserves_retractions(
    spark, tmp_path, monkeypatch
):
    def create_runs(ids_df, post_count):
        timestamp_exprs = (
            f"timestamp_seconds(id) AS {name}" for name in ("started_at", "ended_at")
        )
        return ids_df.selectExpr(
            "md5(string(id)) AS query_id", *timestamp_exprs, f"{post_count}L AS posts"
        )

    monkeypatch.setattr(store, "MOST_WRITES_TO_FOLD", 2)
    table = layouts.MATCH_RUNS.at(spark, tmp_path).append(
        create_runs(spark.range(5000), 7), "large"
    )
    table.append(create_runs(spark.range(0, 1), -7)).append(
        create_runs(spark.range(1, 2), -7)
    )
    assert len(table.superseded()) == 2 and not any(
        path.endswith("large") for path in table.superseded()
    )
    assert table.read().count() == 4998


def test_compaction_preserves_concurrent_appends(spark, table, pairs, monkeypatch):
    monkeypatch.setattr(store, "MOST_WRITES_TO_FOLD", 3)
    rows = [(f"w{n}", "s", 1.0) for n in range(8)]
    barrier = Barrier(8)
    original_write = store.Table._write

    def write_and_wait(table, df, name, **options):
        part = original_write(table, df, name, **options)
        if name.startswith("append"):
            barrier.wait(timeout=120)
        return part

    monkeypatch.setattr(store.Table, "_write", write_and_wait)
    write_file(
        Path(table.path, "old.parquet"), [("w0", "s", 0.5)], schemas.SYNONYM_PAIRS
    )
    run_concurrently(spark, *(lambda row=row: table.append(pairs(row)) for row in rows))
    assert_rows_equal(table.read(), rows)


def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_rewrite(
    table, pairs
):
    def make_transform(concurrent_action):
        def halve_scores(df):
            concurrent_action()
            return df.withColumn("score", F.col("score") / 2)

        return halve_scores

    table.append(pairs(("a", "b", 1.0), ("a", "c", 1.0)))
    table.rewrite(make_transform(lambda: table.append(pairs(("a", "c", 0.9)))))
    with pytest.raises(store.ConcurrentRewriteError):
        table.rewrite(make_transform(table.compact))
    assert_rows_equal(table.read(), [("a", "b", 0.5), ("a", "c", 0.9)])


def test_replay_is_detected_after_superseded_files_are_deleted(spark, tmp_path):
    table = layouts.BATCH_SIZES.at(spark, tmp_path)
    batch = spark.sql("SELECT 'b' AS batch, 1L AS records")
    for superseded_path in (
        table.append(batch, "stream.0").append(batch, "stream.1").compact().superseded()
    ):
        shutil.rmtree(superseded_path.removeprefix("file:"))
    assert table.append(batch, "stream.1").append(batch, "stream.0").read().count() == 2
    assert table.append(batch, "stream.2").read().count() == 3


def test_append_and_read_do_not_list_full_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MOST_WRITES_TO_FOLD", 2)
    monkeypatch.setattr(store, "_RECORDS_PER_FOLDER", 5)
    table = layouts.BATCH_SIZES.at(spark, tmp_path)
    batch = spark.sql("SELECT 'b' AS batch, 1L AS records")
    listings, original_listing = [], files.listing
    monkeypatch.setattr(
        files,
        "listing",
        lambda *args: listings.append(original_listing(*args)) or listings[-1],
    )
    for batch_id in range(12):
        table.append(batch, f"stream.{batch_id}")
    assert table.read().count() == 12
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2
    assert max(map(len, listings)) <= 5


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_space_requires_shared_checkpoint_dir():
    scratch_path = new_scratch_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    )
    assert scratch_path.startswith("hdfs:///shared/nearsay-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_cluster_session({}))
