"""The effect of query expansion on recall, measured in matched posts.

Matching runs once per distinct query body, and the counts are then joined back to the queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.operators.expansion import get_body_terms, is_superstring, get_usable_pairs
from nearsay.operators.index import build_postings
from nearsay.operators.joins import fan_out_join, skew_join
from nearsay.operators.matching import find_term_hits
from nearsay.operators.registry import explode_query_terms, with_body
from nearsay.sources.scratch import materialize

HUB_BODY_THRESHOLD = 1000


def compute_expansion_gain(
    posts: DataFrame, queries: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count the posts that each query matches with and without synonym expansion."""
    queries = materialize(queries.select("query_id", "body"))
    terms = get_body_terms(queries, dictionary).withColumn(
        "is_core", F.expr("term = body")
    )
    return skew_join(queries, compare_term_sets(posts, terms), ["body"]).selectExpr(
        "query_id",
        "body",
        "core_posts AS exact_posts",
        "all_posts AS expanded_posts",
        "try_divide(all_posts - core_posts, all_posts) AS gained_share",
    )


def compute_load_impact(
    posts: DataFrame, registry: DataFrame, dictionary: DataFrame, new_pairs: DataFrame
) -> DataFrame:
    """Return the queries that would gain terms from ``new_pairs``, with post counts before and after."""
    queries = with_body(registry).select("query_id", "body")
    current_terms = get_body_terms(queries, dictionary).withColumn(
        "is_core", F.lit(True)
    )
    candidate_terms = get_usable_pairs(new_pairs, queries).selectExpr(
        "word", "synonym", "false"
    )
    terms = (
        current_terms.union(candidate_terms)
        .groupBy("body", "term")
        .agg(F.bool_or("is_core").alias("is_core"))
    )
    gains = compare_term_sets(posts, terms).filter("extra_terms > 0")
    return skew_join(queries, gains, ["body"]).selectExpr(
        "query_id",
        "extra_terms AS added_terms",
        "core_posts AS posts_before",
        "all_posts AS posts_after",
    )


def compute_superstring_loss(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """For each word, count the posts matched only by its dropped superstring synonyms, such as plurals."""
    dropped_terms = dictionary.filter(
        is_superstring() & F.expr("synonym <> word")
    ).selectExpr("word AS body", "synonym AS term", "false AS is_core")
    core_terms = get_body_terms(dropped_terms, dictionary).withColumn(
        "is_core", F.lit(True)
    )
    return compare_term_sets(posts, core_terms.unionByName(dropped_terms)).selectExpr(
        "body AS word",
        "extra_terms AS dropped_synonyms",
        "core_posts AS matched_posts",
        "all_posts - core_posts AS lost_posts",
    )


def compare_term_sets(
    posts: DataFrame, terms: DataFrame, hub_threshold: int = HUB_BODY_THRESHOLD
) -> DataFrame:
    """For each body, count the posts matching any term, the posts matching an ``is_core`` term, and the
    non-core terms (``extra_terms``).

    A hub is a term shared by more than ``hub_threshold`` bodies. Its matches are not replicated per body.
    """
    terms = materialize(terms)
    hubs = terms.groupBy("term").count().filter(F.col("count") > hub_threshold)
    if hubs.isEmpty():
        counts = _match_posts(build_postings(posts), terms, "body").selectExpr(
            "body", "1L", "bigint(is_core)"
        )
    else:
        counts = _compute_partial_counts(build_postings(posts), terms, hubs)
    return (
        terms.selectExpr(
            "body", "0L AS posts", "0L AS core", "bigint(NOT is_core) AS extra"
        )
        .union(counts.withColumn("extra", F.lit(0)))
        .groupBy("body")
        .sum("posts", "core", "extra")
        .toDF("body", "all_posts", "core_posts", "extra_terms")
    )


def _compute_partial_counts(
    postings: DataFrame, terms: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return partial post and core post counts per body: hub totals plus increments from non-hub terms.

    Bodies with the same hub terms share a ``family`` key, so hub matches are computed once per key.
    """
    hub_lists = (
        skew_join(terms, hubs, ["term"], "left_semi")
        .groupBy("body")
        .agg(F.sort_array(F.collect_list(F.struct("term", "is_core"))).alias("hubs"))
    )
    families = materialize(
        hub_lists.withColumn("family", F.sha2(F.to_json("hubs"), 256))
    )
    family_terms = families.dropDuplicates(["family"]).select(
        "family", F.inline("hubs")
    )
    hub_matches = materialize(
        _match_posts(postings, family_terms, "family").toDF(
            "family", "id", "is_shared_core"
        )
    )
    family_counts = hub_matches.groupBy("family").agg(
        F.count("*"), F.count_if("is_shared_core")
    )
    hub_counts = skew_join(families.drop("hubs"), family_counts, ["family"]).drop(
        "family"
    )

    non_hub_matches = _match_posts(
        postings, skew_join(terms, hubs, ["term"], "left_anti"), "body"
    )
    non_hub_matches = skew_join(
        non_hub_matches, families.drop("hubs"), ["body"], "left"
    )
    incremental_counts = skew_join(
        non_hub_matches, hub_matches, ["family", "id"], "left"
    ).selectExpr(
        "body",
        "bigint(is_shared_core IS NULL)",
        "bigint(is_core AND is_shared_core IS NOT TRUE)",
    )
    return hub_counts.union(incremental_counts)


def _match_posts(postings: DataFrame, terms: DataFrame, group_col: str) -> DataFrame:
    hits = fan_out_join(postings, terms, ["term"])
    return hits.groupBy(group_col, "id").agg(F.bool_or("is_core").alias("is_core"))


def term_contribution(posts: DataFrame, registry: DataFrame) -> DataFrame:
    """For each query and term, count the matched posts and those that no other term in the query matches."""
    terms = explode_query_terms(registry)
    counts = (
        find_term_hits(posts, terms)
        .withColumn(
            "terms_hit", F.count("*").over(Window.partitionBy("id", "query_id"))
        )
        .groupBy("query_id", "term")
        .agg(
            F.count("*").alias("posts"), F.expr("count_if(terms_hit = 1) AS sole_posts")
        )
    )
    return terms.join(counts, ["query_id", "term"], "left").fillna(0)


def find_unexpanded_bodies(
    posts: DataFrame, queries: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the bodies with no usable synonym in any post, with a ``queries`` count and a ``reason``.

    The reason is ``not_listed`` if the body is not in the dictionary, ``only_superstrings`` if expansion
    drops all of its synonyms, and ``synonyms_unseen`` if no post contains any of the remaining ones.
    """
    query_counts = queries.groupBy("body").agg(F.count("*").alias("queries"))
    seen_terms = (
        build_postings(posts)
        .selectExpr("term AS synonym", "true AS is_seen")
        .distinct()
    )
    synonym_stats = (
        skew_join(dictionary, seen_terms, ["synonym"], "left")
        .withColumn("is_usable", ~is_superstring())
        .groupBy(F.col("word").alias("body"))
        .agg(
            F.expr("bool_or(is_usable) AS has_usable"),
            F.expr("count_if(is_usable AND is_seen) AS helpful"),
        )
    )
    return (
        query_counts.join(synonym_stats, "body", "left")
        .filter("coalesce(helpful, 0) = 0")
        .selectExpr(
            "body",
            "queries",
            """CASE WHEN has_usable THEN 'synonyms_unseen'
                    WHEN NOT has_usable THEN 'only_superstrings' ELSE 'not_listed' END AS reason""",
        )
    )


def estimate_match_volume(
    posts: DataFrame, dictionary: DataFrame, sketch_bits: int = 12
) -> DataFrame:
    """Estimate how many posts a search for each dictionary word would match.

    Builds a HyperLogLog sketch of post ids per term and merges the sketches for each word, so individual
    matches are never enumerated. The standard error is about ``1.04 / sqrt(2 ** sketch_bits)``.
    """
    sketches = (
        build_postings(posts)
        .groupBy("term")
        .agg(F.hll_sketch_agg("id", sketch_bits).alias("ids"))
    )
    words = dictionary.selectExpr("word", "word AS term").distinct()
    terms = words.union(get_usable_pairs(dictionary).select("word", "synonym"))
    return (
        skew_join(terms, sketches, ["term"], "left")
        .groupBy("word")
        .agg(
            F.count("*").cast("int").alias("term_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("posts"),
        )
    )
