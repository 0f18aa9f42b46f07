"""Test secret scanning against Python's ``re`` module as a reference. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearsay.llm import corpus, queries
from nearsay.llm.secrets import RULES, Rule, find_secrets, redact_secrets
from nearsay.llm.trigram_index import (
    find_candidates,
    trigram_postings,
    write_trigram_index,
)
from nearsay.llm.trigram_query import ANY_TEXT, AllOf, trigram_query
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    uses_python_udf,
)
from tests.support import assert_rows_equal, collect_sorted_rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'🙂 é TOKEN = "{HEX}" and {ACCESS}',
    "secret=token: abcdefgh, passwd:short, Api_Key': 'made.up-key apikey=made+up",
    f"{ACCESS[:-1]} {HEX[:23]} {HEX.upper()} toKen=abcdefgh paßword=abcdefgh",
    f"{HEX} " * 700 + "password=made_up",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- ghp_"
    + "madeUP" * 6,
]
ROWS = [
    *enumerate(TEXTS),
    (len(EDGE_CASE_TEXTS), TEXTS[len(EDGE_CASE_TEXTS)]),
    (0, ACCESS),
    (None, ACCESS),
]


def find_expected_spans(text, rules=RULES):
    spans = (
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    )
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[a-z]", "[^a]", ".", r"\d", "é", "(?=a)a"]
    ),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.lists(parts, min_size=2, max_size=3).map(
            lambda choices: f"({'|'.join(choices)})"
        ),
        st.builds(
            "(?:{}){}".format,
            parts,
            st.sampled_from(["?", "{0,20}", "{1,20}", "{2}", "{1,3}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_only_rules_without_required_trigrams_need_full_scan(spark):
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]
    assert (
        trigram_query(r"\p{Lu}abc")
        == trigram_query("[a[bc]]de")
        == trigram_query("abc|d")
        == ANY_TEXT
    )
    postings = trigram_postings(
        create_documents_df(spark, enumerate(["a TOKEN", "tok ken", "akia", None]))
    )
    assert_rows_equal(
        find_candidates(postings, [trigram_query("token|key")]).select("doc_id"), [(0,)]
    )


@pytest.mark.parametrize("broadcast_rows", [-1, corpus.BROADCAST_ROWS])
def test_finds_secret_spans_in_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    result_df = find_secrets(create_documents_df(spark, ROWS))
    assert not uses_python_udf(result_df)
    expected = [
        (doc_id, "extra", "extra", find_expected_spans(text)) for doc_id, text in ROWS
    ]
    assert_rows_equal(result_df.select("doc_id", "row", "passed", "secrets"), expected)


def test_persisted_index_supports_many_new_rules(spark, tmp_path):
    rules = [Rule(f"kind{n}", f"key{n:02}-[a-z]+") for n in range(70)]
    rows = list(enumerate(["key00-a key69-b", "key64-c", "key 70", None]))
    write_trigram_index(create_documents_df(spark, rows), f"{tmp_path}/index")
    result_df = find_secrets(
        create_documents_df(spark, rows), rules, spark.read.parquet(f"{tmp_path}/index")
    )
    assert_rows_equal(
        result_df.select("doc_id", "secrets"),
        [(doc_id, find_expected_spans(text, rules)) for doc_id, text in rows],
    )


def test_redaction_removes_only_secrets(spark):
    input_df = create_documents_df(spark, ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    rows = collect_sorted_rows(redacted_df.select("doc_id", "text", "n_chars"))
    assert len(rows) == len(ROWS)
    assert all(
        not find_expected_spans(text) and n_chars == (text and len(text) or n_chars)
        for _, text, n_chars in rows
    )
    assert {row for row in ROWS if not find_expected_spans(row[1])} <= {
        row[:2] for row in rows
    }
    assert '🙂 é [REDACTED]" and [REDACTED]' in {text for _, text, _ in rows}


def test_nested_overlapping_and_adjacent_secrets_are_redacted(spark):
    rules = [
        Rule("long", "abcde"),
        Rule("inner", "b"),
        Rule("late", "d"),
        Rule("across", "efg"),
    ]
    expected_by_input = {
        "abcde": "#",
        "-abcde-": "-#-",
        "abcdefg-b": "#-#",
        "bd": "##",
        "abcdeabcde.": "##.",
    }
    redacted_df = redact_secrets(
        create_documents_df(spark, enumerate(expected_by_input)), rules, "#"
    )
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), enumerate(expected_by_input.values())
    )


def test_redacts_all_checksums_in_large_document(spark):
    separators = [
        f" 🙂 file {number}\r\n" + "é🙂" * (number % 1000 == 0) * 700
        for number in range(20_000)
    ]
    redacted_df = redact_secrets(
        create_documents_df(spark, [(1, HEX.join(separators))])
    )
    assert collect_sorted_rows(redacted_df.select("text")) == [
        ("[REDACTED]".join(separators),)
    ]


def test_empty_table(spark):
    assert_rows_equal(redact_secrets(create_documents_df(spark, [])), [])


def test_secret_scan_on_sample_corpus(spark, sample_dir):
    def summarize_spans(spans):
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        counts = (
            sum(span["kind"] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    texts = read_column_by_id(sample_dir, "documents", "text")
    assert_rows_equal(
        queries.secret_scan(spark, sample_dir),
        [
            (doc_id, *summarize_spans(find_expected_spans(text)))
            for doc_id, text in texts.items()
        ],
    )
