"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from nearsay.operators.matching import match
from nearsay.operators.statuses import decode, to_documents, get_searchable_posts
from nearsay.plans import index, search
from nearsay.session import session_settings
from nearsay.sources.inputs import read_input, read_inputs
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_matching_reads_three_columns_and_shuffles_once(spark, sample_dir):
    statuses, registry = read_inputs(spark, sample_dir, "statuses", "standing_queries")
    plan = get_executed_plan(match(get_searchable_posts(statuses), registry))
    assert "ReadSchema: struct<id:bigint,text:string,lang:string>" in plan
    assert "EqualTo(lang,en)" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query", [search.explain_matches, search.match_as_of, search.match_phrase_terms]
)
def test_matching_at_scale_uses_equi_joins_without_python_udfs(
    spark, sample_dir, like_large_data, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|SinglePartition", plan)


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    plan = get_executed_plan(
        to_documents(decode(read_input(spark, sample_dir, "status_messages")))
    )
    assert plan.count("StructField(hashtags") == 1


def test_vector_codegen_stays_below_jit_method_size_limit(spark, sample_dir, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        search.rerank_matches_by_vector(spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_index_lookup_is_pushed_down_to_sorted_files(
    spark, sample_dir, like_large_data
):
    index_df = index.build_inverted_index(spark, sample_dir)
    assert "EqualTo(term,car)" in get_executed_plan(index_df.filter("term = 'car'"))
    by_file = index_df.withColumn("file", F.input_file_name()).groupBy("file")
    term_ranges = sorted(
        by_file.agg(F.min("term"), F.max("term")).drop("file").collect()
    )
    assert len(term_ranges) > 1
    assert all(
        previous[1] <= current[0]
        for previous, current in zip(term_ranges, term_ranges[1:])
    )
