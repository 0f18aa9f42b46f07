"""Tests for the output and idempotency of the batch jobs and the CLI.

The posts and malformed lines are synthetic test data.
"""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.cli import build_parser, main
from nearsay.functions.geo import Region
from nearsay.jobs.dictionary import load_model_synonyms
from nearsay.jobs.documents import backfill_archive, compact_store
from nearsay.jobs.model import import_word_vectors
from nearsay.jobs.search import search_index
from nearsay.operators.dictionary import build_file_dictionary, collect_synonym_lists
from nearsay.operators.expansion import expand
from nearsay.operators.registry import get_current_registrations, build_exact_queries
from nearsay.plans import dictionary, index, ingest, registry, search, streams
from nearsay.session import session_settings
from nearsay.sources import schemas
from nearsay.sources.inputs import read_input, read_inputs
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    status_json,
    write_file,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that sets each given option to the path of the same name under tmp_path."""
    return lambda command, *options: main(
        [command, *(f"--{option}={tmp_path / option}" for option in options)]
    )


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_synonym_file_load_and_export_are_idempotent(spark, tmp_path, run):
    existing_pairs = [("car", "bus", 0.5), ("a;b", "c", 1.0)]
    write_file(
        tmp_path / "dictionary/old.parquet", existing_pairs, schemas.SYNONYM_PAIRS
    )
    write_lines(tmp_path / "folder/one.txt", "Car;Auto,Café", "no delimiter", ";orphan")
    for _ in range(2):
        run("load-synonym-files", "folder", "dictionary", "quarantine")
    rejected_df = (
        layouts.QUARANTINE.at(spark, tmp_path / "quarantine")
        .read()
        .select("raw_text", "reason")
    )
    assert_rows_equal(
        rejected_df, [("no delimiter", "no_delimiter"), (";orphan", "empty_key")]
    )

    path_args = [f"--dictionary={tmp_path}/dictionary", f"--folder={tmp_path}/out"]
    for _ in range(2):
        main(["export-synonym-files", *path_args, f"--left-out={tmp_path}/rest"])
    assert_rows_equal(spark.read.text(f"{tmp_path}/out*"), [("car;bus,auto,café",)])
    assert_rows_equal(
        layouts.EXCLUDED_PAIRS.at(spark, tmp_path / "rest").read(),
        [("a;b", "c", 1.0, "delimiter")],
    )

    write_lines(tmp_path / "folder/one.txt", "car;van")
    run("load-synonym-files", "folder", "dictionary", "quarantine")
    main(["export-synonym-files", *path_args, f"--left-out={tmp_path}/rest"])
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/out-2"), [("car;bus,auto,café,van",)]
    )


def test_word_vector_import_preserves_line_order_across_file_splits(spark, tmp_path):
    expected = [(f"w{i * 37 % 100}", i, [i / 4, -1.0]) for i in range(100)]
    invalid_lines = [
        "100 2",
        "short 1 ",
        "text 1 x",
        "endless 1 inf",
        " 1 2",
        "alone ",
        "",
    ]
    lines = [f"{word} {x} {y} " for word, _, (x, y) in expected]
    write_lines(tmp_path / "files/model.txt", *invalid_lines, *lines, "w0 9 9")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        model = import_word_vectors(
            spark, f"{tmp_path}/files", 2, f"{tmp_path}/model", f"{tmp_path}/rest"
        )
    assert_rows_equal(model.read(), expected)
    assert_rows_equal(
        layouts.QUARANTINE.at(spark, tmp_path / "rest").read().select("raw_text"),
        zip(invalid_lines),
    )


def test_model_synonym_load_resumes_from_start_rank(spark, tmp_path):
    vectors = {
        "car": [1, 0],
        "auto": [4, 3],
        "Car": [3, 4],
        "NASA": [0, 1],
        "Nasa": [-3, 4],
    }
    vectors |= {"café": [-1, 0], "日本": [0, -1]}
    rows = [
        (word, rank * 10**15, vector)
        for rank, (word, vector) in enumerate(vectors.items())
    ]
    model_path = write_file(tmp_path / "model.parquet", rows, schemas.WORD_VECTORS)
    pairs_path = f"{tmp_path}/pairs"
    load_model_synonyms(
        spark,
        model_path,
        pairs_path,
        end_rank=4 * 10**15,
        neighbours=3,
        words_per_step=3,
    )
    pairs_df = load_model_synonyms(
        spark, model_path, pairs_path, start_rank=4 * 10**15, neighbours=3
    ).read()
    expected = {
        "car": ["NASA", "Car", "auto"],
        "auto": ["NASA", "car", "Car"],
        "Car": ["car", "NASA", "auto"],
        "nasa": ["Car", "auto", "café", "NASA", "Nasa"],
    }
    assert_rows_equal(
        collect_synonym_lists(pairs_df).select("word", "synonyms"), expected.items()
    )
    assert ("nasa", "Car", 0.28) in collect_sorted_rows(pairs_df)


def test_backfill_rerun_ingests_only_new_files_regardless_of_mtime(
    spark, tmp_path, run
):
    write_file(
        tmp_path / "registry/all.parquet",
        [("q", ["car"]), ("r", ["car"])],
        schemas.STANDING_QUERIES,
    )
    options = "archive", "registry", "store", "deliveries", "quarantine", "checkpoint"
    write_lines(
        tmp_path / "archive/one.txt",
        status_json(1, "car"),
        status_json(1, "car"),
        "{bad",
        "{}",
    )
    run("backfill-archive", *options)
    run("backfill-archive", *options)
    write_lines(tmp_path / "archive/two.txt", status_json(2, "bus"))
    os.utime(tmp_path / "archive/two.txt", (0, 0))
    run("backfill-archive", *options)

    documents_df = layouts.DOCUMENTS.at(spark, tmp_path / "store").read()
    assert_rows_equal(
        documents_df.select("id", "matched_queries"), [(1, 2), (1, 2), (2, 0)]
    )
    deliveries_df = layouts.DELIVERIES.at(spark, tmp_path / "deliveries").read()
    assert_rows_equal(
        deliveries_df.select("query_id", "text"), [("q", "car"), ("r", "car")] * 2
    )
    rejected_df = layouts.QUARANTINE.at(spark, tmp_path / "quarantine").read()
    assert_rows_equal(
        rejected_df.selectExpr("record_id", "raw_text", "right(file, 7)"),
        [(2, "{bad", "one.txt")],
    )
    assert documents_df.select("seq").dropna().distinct().count() == 3


def test_backfill_supports_live_service_unicode_tokenization(spark, tmp_path):
    write_file(
        tmp_path / "registry/all.parquet", [("q", ["車"])], schemas.STANDING_QUERIES
    )
    write_lines(tmp_path / "archive/one.txt", status_json(1, "車両"))
    paths = (
        f"{tmp_path}/{name}"
        for name in ("archive", "registry", "store", "out", "rejects", "checkpoint")
    )
    assert_rows_equal(
        backfill_archive(spark, *paths, unicode_words=True)
        .read()
        .select("matched_queries"),
        [(1,)],
    )


def test_compaction_tracks_duplicates_and_deletions_across_overlapping_runs(
    spark, tmp_path
):
    def deletion_json(status_id):
        return json.dumps({"delete": {"status": {"id": status_id}}})

    first_batch = [
        (5, status_json(1, "new")),
        (6, status_json(2, "regretted")),
        (7, deletion_json(3)),
    ]
    second_batch = [
        first_batch[0],
        (4, status_json(1, "old")),
        (8, deletion_json(2)),
        (9, status_json(3, "too late")),
    ]
    for batch_id, rows in enumerate([first_batch, second_batch, second_batch]):
        messages_path = write_file(
            tmp_path / f"{batch_id}.parquet", rows, schemas.MESSAGES
        )
        store = compact_store(
            spark, messages_path, f"{tmp_path}/store", f"{tmp_path}/ledger"
        )
    assert_rows_equal(store.read().select("id", "text", "copies"), [(1, "new", 2)])


def test_compaction_writes_only_statuses_in_input_batch(spark, tmp_path):
    seen_dirs = set()
    for first_seq, ids in [(0, range(50)), (50, [3, 77])]:
        rows = [
            (seq, status_json(status_id, "car"))
            for seq, status_id in enumerate(ids, first_seq)
        ]
        messages_path = write_file(
            tmp_path / f"{first_seq}.parquet", rows, schemas.MESSAGES
        )
        store = compact_store(
            spark, messages_path, f"{tmp_path}/store", f"{tmp_path}/ledger"
        )
        (new_dir,) = set(tmp_path.glob("store/write=*")) - seen_dirs
        seen_dirs.add(new_dir)
        assert_rows_equal(spark.read.parquet(str(new_dir)).select("id"), zip(ids))
    assert store.read().count() == 51


def test_cli_loads_compacts_and_reads_corpus(spark, tmp_path, run, capsys):
    write_lines(tmp_path / "folder/one.txt", "7:It's 5:30", "8:other", "no colon")
    run("load-corpus-files", "folder", "corpus", "quarantine")
    main(["compact-table", "--layout=corpus", f"--path={tmp_path}/corpus"])
    main(
        [
            "read-table",
            "--layout=corpus",
            f"--path={tmp_path}/corpus",
            "--where=line_key = '7'",
        ]
    )
    stdout = capsys.readouterr().out
    assert "[it, 5, 30]" in stdout and "other" not in stdout
    rejected_df = layouts.QUARANTINE.at(spark, tmp_path / "quarantine").read()
    assert_rows_equal(
        rejected_df.selectExpr("record_id", "raw_text", "right(file, 7)"),
        [(2, "no colon", "one.txt")],
    )
    corpus_df = layouts.CORPUS.at(spark, tmp_path / "corpus").read()
    assert_rows_equal(corpus_df.select("line_id", "line_key"), [(0, "7"), (1, "8")])


@pytest.mark.parametrize("more_synonyms", [0, 2000])
def test_unicode_index_search_uses_all_synonyms(spark, tmp_path, more_synonyms):
    texts = ["Car, car and 車両", "cars", "a bus", "1,000", None]
    posts = [{"id": i, "text": text, "lang": "en"} for i, text in enumerate(texts)] * 2
    synonyms = [*map("s{}".format, range(more_synonyms)), "車", "cars", "1,000"]
    data_dir = write_inputs(
        tmp_path, statuses=posts, synonym_pairs=[("car", s, 1.0) for s in synonyms]
    )
    postings_df = index.unicode_boundary_index(
        spark, data_dir, f"{tmp_path}/out"
    ).filter("id = 0")
    assert_rows_equal(
        postings_df,
        [("car", 0, 2, 1), ("and", 0, 1, 3), ("車", 0, 1, 4), ("両", 0, 1, 5)],
    )
    result_df = search_index(
        spark, f"{tmp_path}/out/index", f"{data_dir}/synonym_pairs.parquet", "car"
    )
    assert_rows_equal(result_df, [(0, True, 3), (3, False, 1)])


def test_cli_saves_query_result(spark, tmp_path, awkward_dir):
    main(
        [
            "query",
            "equivalent_queries",
            f"--data-dir={awkward_dir}",
            f"--save-to={tmp_path}/result",
        ]
    )
    expected = collect_sorted_rows(registry.equivalent_queries(spark, awkward_dir))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_cli_drains_stream(spark, tmp_path):
    inside_region, outside_region = (
        status_json(1, "hej", "sv", coordinates={"coordinates": [x, 59]})
        for x in (18, 30)
    )
    write_lines(tmp_path / "feed/one.txt", inside_region, outside_region)
    command = [
        "start-region-feed",
        f"--feed=text:{tmp_path}/feed",
        f"--topic=text:{tmp_path}/topic",
    ]
    command += [
        f"--checkpoint={tmp_path}/checkpoint",
        "--region=10,55,25,70",
        "--lang=sv",
        "--drain",
    ]
    assert build_parser().parse_args(command).region == Region(10, 55, 25, 70)
    main(command)
    assert_rows_equal(spark.read.text(f"{tmp_path}/topic"), [(inside_region,)])


@pytest.mark.parametrize(
    "command", [[], ["query"], ["start-live-service"], ["query", "prune_dictionary"]]
)
def test_help(command, capsys):
    with pytest.raises(SystemExit):
        main([*command, "--help"])
    assert "usage: nearsay" in capsys.readouterr().out


def test_registry_refresh_is_idempotent(spark, tmp_path, awkward_dir):
    assert registry.refresh_stale_queries(spark, awkward_dir, str(tmp_path)).count() > 0
    assert (
        registry.refresh_stale_queries(spark, awkward_dir, str(tmp_path)).count() == 0
    )
    stored_df = layouts.REGISTRY.at(spark, tmp_path / "registry").read()
    assert (
        stored_df.count() == read_input(spark, awkward_dir, "standing_queries").count()
    )


def test_only_retired_queries_are_removed_from_registry(spark, tmp_path, sample_dir):
    report_df = registry.retire_unfollowed_queries(spark, sample_dir, str(tmp_path))
    retired_ids = {
        row.query_id for row in report_df.filter("state = 'retired'").collect()
    }
    original_queries = collect_sorted_rows(
        read_input(spark, sample_dir, "standing_queries")
    )
    assert retired_ids
    stored_df = layouts.REGISTRY.at(spark, tmp_path / "registry").read().drop("seq")
    assert_rows_equal(
        stored_df, [query for query in original_queries if query[0] not in retired_ids]
    )


def test_derived_dictionaries_are_written_with_their_scores(
    spark, tmp_path, sample_dir
):
    table = layouts.DICTIONARY.at(spark, tmp_path / "dictionary")
    retained_df = dictionary.prune_dictionary(spark, sample_dir, str(tmp_path)).filter(
        "verdict = 'keep'"
    )
    pairs_df = read_input(spark, sample_dir, "synonym_pairs")
    assert_rows_equal(
        table.read(),
        collect_sorted_rows(
            pairs_df.join(retained_df, ["word", "synonym"], "left_semi")
        ),
    )
    symmetric_df = dictionary.symmetrize_dictionary(spark, sample_dir, str(tmp_path))
    assert_rows_equal(table.read(), collect_sorted_rows(symmetric_df.drop("origin")))


def test_validation_accounts_for_every_record(spark, tmp_path, awkward_dir):
    rejected_df = ingest.quarantine_bad_input(spark, awkward_dir, str(tmp_path))
    expected = [
        (
            name,
            read_input(spark, awkward_dir, name).count() - rejected_count,
            rejected_count,
        )
        for name, rejected_count in rejected_df.groupBy("source_table")
        .count()
        .collect()
    ]
    assert_rows_equal(
        layouts.INPUT_COUNTS.at(spark, tmp_path / "counts").read(), expected
    )


def test_end_to_end_search_is_idempotent(spark, tmp_path, awkward_dir):
    output_layouts = {
        "dictionary": layouts.DICTIONARY,
        "registry": layouts.REGISTRY,
        "store": layouts.DOCUMENTS,
        "quarantine": layouts.QUARANTINE,
        "deliveries": layouts.MATCHED_POSTS,
    }

    def run_and_collect_tables():
        search.synonym_search_end_to_end(spark, awkward_dir, str(tmp_path))
        return [
            collect_sorted_rows(layout.at(spark, tmp_path / name).read())
            for name, layout in output_layouts.items()
        ]

    first_run = run_and_collect_tables()
    assert all(first_run) and run_and_collect_tables() == first_run
    documents_df = layouts.DOCUMENTS.at(spark, tmp_path / "store").read()
    non_duplicate_df = (
        documents_df.groupBy("id")
        .agg(F.count("*"), F.max("matched_queries"))
        .filter("`count(1)` = 1")
    )
    delivery_counts = Counter(status_id for _, status_id, _ in first_run[-1])
    assert all(
        match_count == delivery_counts[status_id]
        for status_id, _, match_count in non_duplicate_df.collect()
    )


def test_concurrent_dictionary_loads_preserve_all_pairs(spark, tmp_path, sample_dir):
    model_path = f"{sample_dir}/word_vectors.parquet"
    upserted_rows = [
        *collect_sorted_rows(
            load_model_synonyms(
                spark, model_path, f"{tmp_path}/a", end_rank=32070
            ).read()
        ),
        *collect_sorted_rows(
            load_model_synonyms(
                spark, model_path, f"{tmp_path}/b", start_rank=32070
            ).read()
        ),
        *collect_sorted_rows(
            build_file_dictionary(read_input(spark, sample_dir, "synonym_lines"))
        ),
    ]
    existing_rows = collect_sorted_rows(read_input(spark, sample_dir, "synonym_pairs"))
    assert_valid_upsert(
        dictionary.concurrent_dictionary_loads(spark, sample_dir),
        existing_rows,
        upserted_rows,
    )


def test_concurrent_bulk_load_and_stream_preserve_all_queries(
    spark, tmp_path, sample_dir
):
    messages_df, pairs_df, existing_df = read_inputs(
        spark, sample_dir, "query_messages", "synonym_pairs", "standing_queries"
    )
    streamed_df = expand(get_current_registrations(messages_df), pairs_df).select(
        "query_id", "terms"
    )
    upserted_rows = collect_sorted_rows(
        streamed_df.union(build_exact_queries(pairs_df))
    )
    for _ in range(2):
        result_df = streams.stream_register_during_bulk_load(
            spark, sample_dir, str(tmp_path)
        )
        assert_valid_upsert(result_df, collect_sorted_rows(existing_df), upserted_rows)


def assert_valid_upsert(result_df, existing_rows, upserted_rows):
    """Assert that each key appears once, with one of its upserted values or, if it has none, its existing value."""
    allowed_values = defaultdict(list)
    for *key, value in upserted_rows:
        allowed_values[tuple(key)].append(value)
    allowed_values = {
        tuple(key): [value] for *key, value in existing_rows
    } | allowed_values
    rows = collect_sorted_rows(result_df)
    assert sorted(row[:-1] for row in rows) == sorted(allowed_values)
    assert all(row[-1] in allowed_values[row[:-1]] for row in rows)
