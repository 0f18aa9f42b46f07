"""Find standing queries that match largely the same posts, using an exact set-similarity join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.operators.joins import fan_out_join, skew_join
from nearsay.operators.matching import match
from nearsay.operators.registry import find_equivalence_groups
from nearsay.sources.scratch import materialize

# Keeps floating-point error from making a filter stricter than the threshold.
_EPSILON = 1e-9


def find_overlapping_query_pairs(
    posts: DataFrame, registry: DataFrame, least_jaccard: float = 0.5
) -> DataFrame:
    """Return all query pairs whose matched posts have a Jaccard similarity of at least ``least_jaccard``.

    Pairing all queries that share a post would be quadratic in the popularity of a term. Instead, queries
    with identical terms are matched as one group, and each group generates candidates only from its
    posts that match the fewest groups (prefix filtering). Neither optimization drops a qualifying pair.
    """
    if not 0 < least_jaccard <= 1:
        raise ValueError("least_jaccard must be above 0 and at most 1")
    members = materialize(
        find_equivalence_groups(registry).select("canonical_id", "query_id")
    )
    canonical_queries = registry.join(
        members.filter("canonical_id = query_id"), "query_id", "left_semi"
    )
    matches = materialize(
        match(posts, canonical_queries).selectExpr(
            "query_id AS group_id", "id", "count(*) OVER (PARTITION BY id) AS takers"
        )
    )
    probe_limits = materialize(_compute_probe_limits(matches, least_jaccard))

    self_pairs = probe_limits.selectExpr(
        "group_id", "group_id AS other_id", "size AS shared_posts", "1D AS jaccard"
    )
    shared_matches = materialize(
        skew_join(matches.filter("takers > 1"), probe_limits, ["group_id"])
    )
    pairs = _find_similar_groups(shared_matches, least_jaccard).unionByName(self_pairs)
    pairs = fan_out_join(pairs, members.toDF("group_id", "one"), ["group_id"])
    pairs = fan_out_join(
        pairs.hint("rebalance", "one"), members.toDF("other_id", "other"), ["other_id"]
    )
    return pairs.filter("group_id <> other_id OR one < other").selectExpr(
        "least(one, other) AS query_a",
        "greatest(one, other) AS query_b",
        "shared_posts",
        "jaccard",
    )


def _compute_probe_limits(matches: DataFrame, least_jaccard: float) -> DataFrame:
    """Compute each group's ``size``, prefix frequency cutoff (``most_takers``) and suffix size (``unprobed``).

    The suffix is less than ``least_jaccard`` of the set, too small to hold the required overlap, so every
    similar set intersects the prefix. The windows run over a histogram, never over a group's posts.
    """
    window = Window.partitionBy("group_id")
    min_overlap = F.col("size") * (least_jaccard - _EPSILON)
    return (
        matches.groupBy("group_id", "takers")
        .count()
        .withColumn("size", F.sum("count").over(window))
        .withColumn(
            "unprobed",
            F.sum("count").over(window.orderBy(F.desc("takers"))) - F.col("count"),
        )
        .filter(
            (F.col("unprobed") < min_overlap)
            & (F.expr("unprobed + count") >= min_overlap)
        )
        .selectExpr("group_id", "size", "takers AS most_takers", "unprobed")
    )


def _find_similar_groups(shared_matches: DataFrame, least_jaccard: float) -> DataFrame:
    """Join on the smaller set's prefix, then count the suffix overlap for pairs that can still qualify."""
    prefixes = shared_matches.filter("takers <= most_takers").select(
        "id", "group_id", "size", "unprobed"
    )
    suffixes = shared_matches.filter("takers > most_takers").select("id", "group_id")
    other_matches = shared_matches.selectExpr(
        "id", "group_id AS other_id", "size AS other_size"
    )

    pair_cols = ["group_id", "other_id", "size", "other_size"]
    min_overlap = F.expr("size + other_size") * (
        least_jaccard / (1 + least_jaccard) - _EPSILON
    )
    candidates = materialize(
        skew_join(prefixes, other_matches, ["id"])
        .filter("size < other_size OR size = other_size AND group_id < other_id")
        .filter(F.col("size") >= min_overlap)
        .groupBy(*pair_cols, "unprobed")
        .agg(F.count("*").alias("shared_posts"))
        .filter(F.expr("shared_posts + unprobed") >= min_overlap)
        .drop("unprobed")
    )
    suffix_candidates = fan_out_join(
        suffixes, candidates.select(*pair_cols), ["group_id"]
    )
    suffix_matches = suffix_candidates.join(
        other_matches, ["id", "other_id", "other_size"], "left_semi"
    )
    return (
        candidates.union(suffix_matches.select(*pair_cols, F.lit(1)))
        .groupBy(*pair_cols)
        .agg(F.sum("shared_posts").alias("shared_posts"))
        .withColumn(
            "jaccard", F.expr("shared_posts / (size + other_size - shared_posts)")
        )
        .filter(F.col("jaccard") >= least_jaccard)
        .drop("size", "other_size")
    )
