"""Match statistics for standing queries: locations, hashtags, authors and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions import geo
from nearsay.functions.clock import utc_date
from nearsay.operators.index import count_posts_per_term
from nearsay.operators.matching import match
from nearsay.operators.ranking import top_k
from nearsay.operators.registry import explode_query_terms
from nearsay.operators.statuses import get_searchable_posts
from nearsay.sources.scratch import materialize

_POINT = "coordinates.coordinates"


def region_coverage(
    statuses: DataFrame, registry: DataFrame, region: geo.Region = geo.FEED_REGION
) -> DataFrame:
    """Count each query's matches inside the region, outside it and without a location."""
    is_inside = geo.in_region(region, _POINT, "place.bounding_box.coordinates")
    counts = (
        match(get_searchable_posts(statuses, is_inside.alias("inside")), registry)
        .groupBy("query_id")
        .agg(
            F.expr("count_if(inside) AS inside_posts"),
            F.expr("count_if(NOT inside) AS outside_posts"),
            F.expr("count_if(inside IS NULL) AS unlocated_posts"),
        )
    )
    return registry.select("query_id").join(counts, "query_id", "left").fillna(0)


def map_cells(statuses: DataFrame, registry: DataFrame) -> DataFrame:
    """Count matches with exact coordinates, and their distinct authors, per query and one-degree cell."""
    posts = get_searchable_posts(
        statuses.filter(geo.contains(geo.WORLD, _POINT)),
        "user_id",
        F.floor(geo.longitude(_POINT)).cast("int").alias("lon_cell"),
        F.floor(geo.latitude(_POINT)).cast("int").alias("lat_cell"),
    )
    return (
        match(posts, registry)
        .groupBy("query_id", "lon_cell", "lat_cell")
        .agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"))
    )


def top_hashtags(statuses: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top ``k`` lowercased hashtags by number of matching posts."""
    hashtags = F.expr(
        "transform(filter(entities.hashtags.text, t -> t <> ''), t -> lower(t))"
    )
    tagged = statuses.filter(F.array_size("entities.hashtags") > 0)
    counts = (
        match(
            get_searchable_posts(tagged, F.array_distinct(hashtags).alias("hashtags")),
            registry,
        )
        .select("query_id", F.explode_outer("hashtags").alias("hashtag"))
        .filter("hashtag IS NOT NULL")
        .groupBy("query_id", "hashtag")
        .agg(F.count("*").alias("posts"))
    )
    ranked = top_k(counts, ["query_id"], [F.desc("posts"), "hashtag"], k, "hashtag_no")
    return ranked.select("query_id", "hashtag_no", "hashtag", "posts")


def author_reach(
    statuses: DataFrame, registry: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Count each query's matches and approximate distinct authors, per day and over ``all`` days.

    The overall estimate merges the daily HyperLogLog sketches, so the matches are read only once.
    """
    posts = get_searchable_posts(
        statuses, "user_id", utc_date("created_at").alias("day")
    )
    return (
        match(posts, registry)
        .groupBy("query_id", "day")
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg("user_id", sketch_bits).alias("authors"),
        )
        .withColumn("period", F.expr("explode(array(string(day), 'all'))"))
        .groupBy("query_id", "period")
        .agg(
            F.sum("posts").alias("posts"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"),
        )
    )


def compute_term_fanout(statuses: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the (query, post) pairs each registered term produces, and their share of the total."""
    query_counts = (
        explode_query_terms(registry).groupBy("term").agg(F.count("*").alias("queries"))
    )
    fanout = materialize(
        query_counts.join(
            count_posts_per_term(get_searchable_posts(statuses)), "term", "left"
        )
        .fillna(0)
        .withColumn("hits", F.expr("queries * posts"))
    )
    return fanout.withColumn(
        "hit_share", F.try_divide("hits", fanout.select(F.sum("hits")).scalar())
    )
