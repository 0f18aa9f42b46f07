"""Query expansion: mapping a query's ``body``, the search word, to the terms it matches.

A body is looked up by exact match, without tokenization. Its terms are the body and any synonyms that
don't contain it: a search for ``car`` adds ``auto``, but neither ``cars`` nor ``racecar``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.vectors import SCORE_DECIMALS
from nearsay.operators.dictionary import parse_file_pairs, collect_synonym_lists
from nearsay.operators.joins import fan_out_join, choose_fan_out_strategy, skew_join
from nearsay.sources.scratch import materialize


def is_superstring(synonym_col: str = "synonym", word_col: str = "word") -> Column:
    """Check whether the synonym contains or equals the word, case-sensitively."""
    return F.contains(synonym_col, word_col)


def get_usable_pairs(
    dictionary: DataFrame, queries: DataFrame | None = None
) -> DataFrame:
    """Return pairs whose synonym doesn't contain the word, limited to the bodies of ``queries`` if given."""
    usable_pairs = dictionary.filter(~is_superstring())
    if queries is None:
        return usable_pairs
    return skew_join(
        usable_pairs,
        queries.selectExpr("body AS word").distinct(),
        ["word"],
        "left_semi",
    )


def expand(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``terms`` array that the registry stores: the body, then synonyms by ascending score."""
    return expand_with_pairs(queries, get_usable_pairs(dictionary, queries))


def expand_with_pairs(queries: DataFrame, usable_pairs: DataFrame) -> DataFrame:
    """Expand queries like :func:`expand`, using pairs already filtered by :func:`get_usable_pairs`."""
    synonym_lists = collect_synonym_lists(usable_pairs).selectExpr(
        "word AS body", "synonyms"
    )
    return skew_join(queries, synonym_lists, ["body"], "left").selectExpr(
        *queries.columns, "concat(array(body), coalesce(synonyms, array())) AS terms"
    )


def get_body_terms(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per distinct ``body`` and ``term``. Use this for matching, as it builds no arrays."""
    synonyms = get_usable_pairs(dictionary, queries).selectExpr(
        "word AS body", "synonym AS term"
    )
    return (
        queries.select("body")
        .distinct()
        .withColumn("term", F.col("body"))
        .unionByName(synonyms)
    )


def get_terms_at_registration(
    messages: DataFrame, dictionary: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each registration's terms, using the dictionary and the files loaded as of ``sent_at``."""
    stored_pairs = dictionary.selectExpr(
        "word", "synonym", "timestamp(NULL) AS loaded_at"
    )
    available_terms = (
        get_usable_pairs(
            stored_pairs.unionByName(parse_file_pairs(lines).drop("score"))
        )
        .groupBy(F.col("word").alias("body"), F.col("synonym").alias("term"))
        .agg(
            F.expr("bool_or(loaded_at IS NULL) AS is_stored"),
            F.expr("min(loaded_at) AS since"),
        )
    )
    synonyms = (
        fan_out_join(messages, materialize(available_terms), ["body"])
        .filter("is_stored OR since <= sent_at")
        .selectExpr(
            "seq", "query_id", "term", "if(is_stored, 'stored', 'file') AS origin"
        )
    )
    bodies = messages.selectExpr("seq", "query_id", "body AS term", "'body' AS origin")
    return bodies.unionByName(synonyms)


def expand_multi_hop(
    queries: DataFrame,
    dictionary: DataFrame,
    max_hops: int = 4,
    min_strength: float = 0.5,
) -> DataFrame:
    """Expand synonyms transitively while the product of their scores is at least ``min_strength``.

    Returns each query's terms with their minimum ``hops`` and maximum ``strength``. Paths are never
    enumerated: each hop keeps one row per body and term, and expands only those whose strength improved.
    """
    edges = dictionary.filter(
        (F.col("score") <= 1) & _meets_threshold(F.col("score"), min_strength)
    )
    edges = edges.filter("score > 0").selectExpr(
        "word AS term", "synonym AS next_term", "score"
    )
    bodies = queries.select("body").distinct()
    frontiers = [
        bodies.selectExpr("body", "body AS term", "0 AS hops", "1D AS strength")
    ]
    join_fn = choose_fan_out_strategy(edges)
    for hop in range(1, max_hops + 1):
        candidates = (
            join_fn(frontiers[-1], edges, ["term"])
            .selectExpr(
                "body",
                "next_term AS term",
                f"{hop} AS hops",
                "strength * score AS strength",
            )
            .filter(_meets_threshold(F.col("strength"), min_strength))
        )
        frontiers.append(
            candidates
            if hop == max_hops
            else materialize(_filter_improved_terms(candidates, frontiers, hop))
        )
    reachable_terms = (
        reduce(DataFrame.unionByName, frontiers)
        .filter((F.col("term") == F.col("body")) | ~is_superstring("term", "body"))
        .groupBy("body", "term")
        .agg(
            F.min("hops").alias("hops"),
            F.round(F.max("strength"), SCORE_DECIMALS).alias("strength"),
        )
    )
    query_terms = fan_out_join(
        reachable_terms, queries.select("body", "query_id"), ["body"]
    )
    return query_terms.select("query_id", "term", "hops", "strength")


def _meets_threshold(strength: Column, threshold: float) -> Column:
    return F.when(strength >= threshold, True).otherwise(
        F.round(strength, SCORE_DECIMALS) >= threshold
    )


def _filter_improved_terms(
    candidates: DataFrame, previous_frontiers: list[DataFrame], hop: int
) -> DataFrame:
    """Keep the terms whose strength at this hop exceeds that of every shorter path."""
    return (
        reduce(DataFrame.unionByName, previous_frontiers, candidates)
        .groupBy("body", "term")
        .agg(
            F.expr(f"max(strength) FILTER (WHERE hops = {hop}) AS strength"),
            F.expr(f"max(strength) FILTER (WHERE hops < {hop}) AS so_far"),
        )
        .filter("strength > coalesce(so_far, 0)")
        .selectExpr("body", "term", f"{hop} AS hops", "strength")
    )
