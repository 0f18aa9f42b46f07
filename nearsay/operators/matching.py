"""Match posts against standing queries with an equi-join of post tokens and query terms.

A query matches a post if any of its terms exactly equals a token. ``terms`` has a ``term`` column plus
the key it belongs to, usually ``query_id``. Post text is dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.clock import DAY, add_seconds, time_bucket
from nearsay.functions.text import TOKEN_PATTERN, phrase_tokens, tokens
from nearsay.functions.word_boundaries import WORD_PATTERN
from nearsay.operators.expansion import get_body_terms
from nearsay.operators.index import index_entries, build_postings
from nearsay.operators.joins import fan_out_join, interval_join, skew_join
from nearsay.operators.ranking import earliest_per_key
from nearsay.operators.registry import explode_query_terms
from nearsay.operators.timeline import collapse_state_runs
from nearsay.sources.scratch import materialize


def find_term_hits(
    posts: DataFrame, terms: DataFrame, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Join each post to every row of ``terms`` whose term it contains."""
    return fan_out_join(build_postings(posts, pattern), terms, ["term"])


def match_terms(
    posts: DataFrame, terms: DataFrame, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return term hits deduplicated to one row per post and key of ``terms``."""
    return find_term_hits(posts, terms, pattern).drop("term").distinct()


def match(
    posts: DataFrame, registry: DataFrame, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return one row per post and matching ``query_id``, with all post columns except the text."""
    return match_terms(posts, explode_query_terms(registry), pattern)


def match_with_exact_flag(
    posts: DataFrame, registry: DataFrame, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return matches with ``is_exact``, which is true if the query body matches without synonyms."""
    hits = find_term_hits(posts, explode_query_terms(registry, mark_body=True), pattern)
    group_cols = hits.drop("term", "is_body").columns
    return hits.groupBy(*group_cols).agg(F.bool_or("is_body").alias("is_exact"))


def explain(posts: DataFrame, registry: DataFrame) -> DataFrame:
    """Return matches with the number of matching terms and the term that occurs first in the post."""
    hits = fan_out_join(
        index_entries(posts), explode_query_terms(registry, mark_body=True), ["term"]
    )
    return hits.groupBy("query_id", "id").agg(
        F.bool_or("is_body").alias("is_exact"),
        F.count("*").cast("int").alias("terms_hit"),
        F.min_by("term", "first_position").alias("first_term"),
        F.min("first_position").alias("first_position"),
    )


def match_ignoring_case(posts: DataFrame, registry: DataFrame) -> DataFrame:
    """Match on lowercased terms. ``is_new`` flags matches that the original terms would miss."""
    terms = explode_query_terms(registry).selectExpr(
        "query_id", "lower(term) AS term", "term <> lower(term) AS was_folded"
    )
    hits = find_term_hits(posts, terms)
    return hits.groupBy("query_id", "id").agg(F.bool_and("was_folded").alias("is_new"))


def compare_tokenizers(posts: DataFrame, registry: DataFrame) -> DataFrame:
    """Return matches from either tokenizer, with ``found_by`` set to ``both``, ``simple`` or ``unicode``."""
    tokenized = posts.withColumns(
        {"simple": tokens("text"), "unicode": tokens("text", WORD_PATTERN)}
    )
    token_lists = tokenized.unpivot("id", ["simple", "unicode"], "tokenizer", "tokens")
    terms = token_lists.select(
        "id", "tokenizer", F.explode(F.array_distinct("tokens")).alias("term")
    )
    return (
        fan_out_join(terms, explode_query_terms(registry), ["term"])
        .groupBy("query_id", "id")
        .agg(
            F.expr(
                """CASE WHEN bool_and(tokenizer = 'simple') THEN 'simple'
                        WHEN bool_and(tokenizer = 'unicode') THEN 'unicode' ELSE 'both' END AS found_by"""
            )
        )
    )


def match_phrases(posts: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each multi-word term in each post that contains it as a phrase.

    Both sides are split into bigrams, which are far more selective join keys than single words. A
    phrase matches where all of its bigrams imply the same start position.
    """
    phrases = explode_query_terms(registry).filter(F.size(phrase_tokens("term")) > 1)
    phrase_bigrams = _extract_bigrams(
        phrases.select("term").distinct(), "term", "term"
    ).selectExpr("term", "pair", "offset AS phrase_offset", "pairs")
    occurrences = (
        fan_out_join(
            _extract_bigrams(posts, "id", "text").drop("pairs"),
            phrase_bigrams,
            ["pair"],
        )
        .groupBy("id", "term", "pairs", F.expr("offset - phrase_offset"))
        .count()
        .filter("count = pairs")
        .groupBy("id", "term")
        .agg(F.count("*").cast("int").alias("occurrences"))
    )
    return fan_out_join(occurrences, phrases, ["term"]).select(
        "query_id", "term", "id", "occurrences"
    )


def _extract_bigrams(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    return (
        df.select(key_col, phrase_tokens(text_col).alias("words"))
        .selectExpr(
            "*", "size(words) - 1 AS pairs", "posexplode_outer(words) AS (offset, word)"
        )
        .filter("offset < pairs")
        .selectExpr(
            key_col,
            "concat(word, ' ', get(words, offset + 1)) AS pair",
            "offset",
            "pairs",
        )
    )


def match_as_of(
    posts: DataFrame, registrations: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Match each post against the query versions that were active at its ``created_at``.

    Posts are matched once per distinct body, regardless of how many query versions share it, and only
    between that body's first and last use.
    """
    versions = materialize(
        collapse_state_runs(registrations, ["query_id"], ["seq", "body"]).drop(
            "run_no", "events"
        )
    )
    matched_bodies = match_active_bodies(posts, versions, dictionary)
    matches = interval_join(matched_bodies, versions, ["body"], "created_at")
    return matches.select("query_id", "id", "seq", "body")


def match_active_bodies(
    posts: DataFrame, versions: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Match posts to each query body, between its earliest ``valid_from`` and latest ``valid_to``."""
    active_ranges = versions.groupBy("body").agg(
        F.min("valid_from").alias("since"),
        F.expr("if(count(valid_to) = count(*), max(valid_to), NULL) AS until"),
    )
    terms = materialize(
        skew_join(get_body_terms(versions, dictionary), active_ranges, ["body"])
    )
    hits = find_term_hits(posts, terms).filter(
        "since <= created_at AND (until IS NULL OR created_at < until)"
    )
    return hits.drop("term", "since", "until").distinct()


def match_lookback_window(
    posts: DataFrame,
    registrations: DataFrame,
    registry: DataFrame,
    dictionary: DataFrame,
    seconds: int = DAY,
) -> DataFrame:
    """Match each query not in the registry against posts in the window before its first ``sent_at``.

    The time bucket is part of the join key, so each query joins to only two buckets of posts.
    """
    first_registrations = earliest_per_key(
        registrations, ["query_id"], ["sent_at", "seq"]
    )
    new_queries = materialize(
        first_registrations.join(registry, "query_id", "left_anti").drop("seq")
    )
    sent_bucket = time_bucket("sent_at", seconds)
    terms = fan_out_join(
        get_body_terms(new_queries, dictionary), new_queries, ["body"]
    ).select(
        "query_id",
        "term",
        "sent_at",
        F.explode(F.array(sent_bucket - 1, sent_bucket)).alias("slot"),
    )
    postings = build_postings(
        posts.withColumn("slot", time_bucket("created_at", seconds))
    )
    return (
        fan_out_join(postings, materialize(terms), ["term", "slot"])
        .filter(
            (F.col("created_at") >= add_seconds("sent_at", -seconds))
            & F.expr("created_at < sent_at")
        )
        .select("query_id", "id", "created_at")
        .distinct()
    )
