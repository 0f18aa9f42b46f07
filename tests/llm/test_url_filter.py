"""Test rule-based and model-based URL classification. All URLs are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from nearsay.llm.url_filter import classify_urls, train_url_model
from tests.llm.samples import create_documents_df, generate_random_text, uses_python_udf
from tests.support import assert_rows_equal, create_df

LABELLED = "url string, blocked boolean"
RULES = "host string, path string, verdict string"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(create_df(spark, [("https://a.example", None)], LABELLED))


def create_pages_df(spark, urls):
    return create_documents_df(spark, enumerate(urls)).withColumnRenamed("text", "url")


def test_longest_matching_rule_takes_precedence(spark, untrained, any_join_strategy):
    rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("org", "/x", "allow"),
    ]
    rules += [
        ("org", "/x", "block"),
        ("net", "/", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "HTTP://Www.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?next=http://b.net/", "example.net", "", None, "allow"),
        ("://net/\n", "net", "/\n", "net/", "block"),
        ("http://É.example.net:80/", "É.example.net:80", "/", None, "allow"),
        ("http://example.org/xy", "example.org", "/xy", "org/x", "block"),
        ("http://example.com/", "example.com", "/", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.net/")),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, [case[0] for case in cases]),
        create_df(spark, rules, RULES),
        untrained,
    )
    assert not uses_python_udf(classified_df)
    actual_df = classified_df.select(
        "url", "host", "path", "rule", "verdict", "score", "domain"
    )
    assert_rows_equal(actual_df, [(*case, 0.5, "extra") for case in cases])


def test_model_classifies_unseen_hosts(spark):
    blocked_by_category = {
        "casino": True,
        "pills": True,
        "library": False,
        "garden": False,
    }
    names = generate_random_text(1, 60).split()
    urls = [
        (f"https://{category}-{name}.example/{name}", blocked_by_category[category])
        for name, category in itertools.product(names, blocked_by_category)
    ]
    model = train_url_model(create_df(spark, urls[:160], LABELLED), steps=10)
    classified_df = classify_urls(
        create_df(spark, urls[160:], LABELLED), create_df(spark, [], RULES), model
    )
    assert (
        classified_df.filter(F.col("blocked") == (F.col("verdict") == "block")).count()
        == 80
    )


def test_empty_table(spark, untrained):
    assert_rows_equal(
        classify_urls(
            create_pages_df(spark, []),
            create_df(spark, [("net", "/", "block")], RULES),
            untrained,
        ),
        [],
    )
