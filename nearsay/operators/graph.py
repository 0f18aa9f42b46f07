"""Graph algorithms on the synonym dictionary: connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.components import connected_components
from nearsay.operators.dictionary import get_edges
from nearsay.operators.iteration import propagate_values
from nearsay.operators.joins import skew_join
from nearsay.sources.scratch import materialize

# Sentinel node for the PageRank base score. It cannot collide, as no edge has an empty endpoint.
_BASE_SCORE_KEY = ""


def find_synonym_groups(dictionary: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Find connected components of edges scoring at least ``min_score``, labelled by their minimum word."""
    strong_edges = get_edges(dictionary).filter(F.col("score") >= min_score)
    components = connected_components(strong_edges.select("word", "synonym"))
    group_sizes = components.groupBy("parent").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = components.union(group_sizes.select("parent", "parent"))
    return skew_join(members, group_sizes.hint("merge"), ["parent"]).selectExpr(
        "node AS word", "parent AS group_word", "group_size"
    )


def compute_pagerank(
    dictionary: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank (``hub_score``) and in-degree (``listed_under``) of every word with an edge.

    A score is the sum of a word's incoming contributions plus a uniform base score that brings the
    total to 1. The base score is propagated as the value of a sentinel node, so that an iteration is
    a single join and sum.
    """
    edges = get_edges(dictionary).selectExpr("word AS source", "synonym AS word")
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, 1, 0, word, 0, 1) AS (word, outgoing, incoming)"
        )
        .groupBy("word")
        .agg(
            F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("listed_under")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    edge_weights = nodes.select("word", F.try_divide(F.lit(damping), "outgoing")).toDF(
        "source", "weight"
    )
    word_contribution = F.struct("word", "weight")
    base_deduction = F.struct(
        F.lit(_BASE_SCORE_KEY).alias("word"),
        (-uniform_score * F.col("weight")).alias("weight"),
    )
    # Each edge propagates a fraction of both its source's value and the base score. That contribution
    # is deducted from the base score, spread evenly over all nodes.
    transitions = (
        skew_join(edges, edge_weights, ["source"])
        .withColumn("source", F.explode(F.array("source", F.lit(_BASE_SCORE_KEY))))
        .select("source", F.inline(F.array(word_contribution, base_deduction)))
        .groupBy("source", "word")
        .agg(F.sum("weight").alias("weight"))
    )
    is_base = F.col("word") == _BASE_SCORE_KEY
    next_value = (
        F.expr("sum(value * weight)") + F.when(is_base, uniform_score).otherwise(0)
    ).alias("value")
    initial_values = dictionary.sparkSession.sql(
        "SELECT ? AS word, ? AS value", [_BASE_SCORE_KEY, uniform_score]
    )
    values = propagate_values(
        transitions,
        initial_values,
        lambda messages: messages.groupBy("word").agg(next_value),
        iterations,
    )
    base_score = values.filter(is_base).select(F.sum("value")).scalar()
    return nodes.join(values, "word", "left").select(
        "word", (F.zeroifnull("value") + base_score).alias("hub_score"), "listed_under"
    )
