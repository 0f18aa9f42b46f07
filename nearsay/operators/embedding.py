"""Training and retrofitting of word vectors by propagation over a weighted word graph.

Every iteration is a join and a sum, so the vocabulary and its vectors never have to fit on one machine.
An edge has a destination ``word``, the ``source`` whose vector it receives, and a ``weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import tokens
from nearsay.functions.vectors import divide_by_scalar, l2_norm, vector_sum
from nearsay.operators.approximate_neighbours import nearest_words
from nearsay.operators.cooccurrence import compute_pmi
from nearsay.operators.iteration import propagate_values
from nearsay.operators.joins import skew_join
from nearsay.operators.neighbours import (
    DEFAULT_NEIGHBOURS,
    with_vector_norm,
    get_vector_dimension,
)
from nearsay.operators.ranking import number_rows
from nearsay.sources.scratch import materialize


def train(
    sentences: DataFrame, width: int = 64, min_occurrences: int = 5, passes: int = 3
) -> DataFrame:
    """Learn a vector for each frequent word in the ``tokens`` arrays, and rank words by frequency.

    Vectors are initialized pseudo-randomly. Each iteration replaces them with the sum of the unit
    vectors of co-occurring words, weighted by positive pointwise mutual information (PPMI). This is a
    random projection (Chen et al. 2019) of the matrix that skip-gram models factorize (Levy and
    Goldberg 2014).
    """
    sentences = materialize(sentences.select("tokens"))
    word_counts = (
        sentences.select(F.explode("tokens").alias("word")).groupBy("word").count()
    )
    frequent_words = word_counts.toDF("word", "occurrences").filter(
        F.col("occurrences") >= min_occurrences
    )
    vocabulary = number_rows(
        frequent_words, [F.desc("occurrences"), "word"], "word_rank"
    )

    ppmi_edges = compute_pmi(sentences, words=vocabulary).filter("pmi > 0")
    ppmi_edges = ppmi_edges.selectExpr(
        "term AS word", "related AS source", "pmi AS weight"
    )
    edges = ppmi_edges.unionByName(
        vocabulary.selectExpr("word", "word AS source", "1D AS weight")
    )

    def with_norm(vectors: DataFrame) -> DataFrame:
        return vectors.withColumn("length", l2_norm("vector", width))

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return with_norm(
            _sum_weighted_vectors(
                messages.withColumn("weight", F.expr("weight / length")), width
            )
        )

    vectors = propagate_values(
        edges,
        with_norm(_init_random_vectors(vocabulary, width)),
        aggregate_messages,
        passes,
    )
    return vocabulary.join(vectors, "word").select(
        *vocabulary.columns,
        divide_by_scalar("vector", "length", width)
        .cast("array<float>")
        .alias("vector"),
    )


def retrofit(vectors: DataFrame, pairs: DataFrame, passes: int = 10) -> DataFrame:
    """Retrofit normalized vectors to the given synonym pairs (Faruqui et al. 2015).

    In each iteration, a word with synonyms averages its original vector with the mean of theirs.
    Returns ``word``, ``word_rank`` and a ``vector`` of doubles.
    """
    width = get_vector_dimension(vectors)
    unit_vectors = materialize(
        with_vector_norm(vectors, width).select(
            "word",
            "word_rank",
            divide_by_scalar("vector", "length", width).alias("vector"),
        )
    )
    bidirectional_edges = pairs.selectExpr(
        "stack(2, word, synonym, synonym, word) AS (word, source)"
    )
    edges = materialize(
        _filter_edges_by_words(
            bidirectional_edges.filter("word <> source"), unit_vectors
        ).distinct()
    )
    edge_weights = edges.groupBy("word").agg((0.5 / F.count("*")).alias("weight"))
    initial_vectors = materialize(
        unit_vectors.join(edge_weights, "word", "left_semi").drop("word_rank")
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return _sum_weighted_vectors(
            messages.unionByName(initial_vectors.withColumn("weight", F.lit(0.5))),
            width,
        )

    retrofitted = propagate_values(
        skew_join(edges, edge_weights, ["word"]),
        initial_vectors,
        aggregate_messages,
        passes,
    )
    return unit_vectors.join(
        retrofitted.toDF("word", "adjusted"), "word", "left"
    ).selectExpr("word", "word_rank", "coalesce(adjusted, vector) AS vector")


def suggest_synonyms_for_new_words(
    posts: DataFrame,
    vectors: DataFrame,
    least_posts: int = 20,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Suggest the ``k`` most similar model words for each frequent out-of-vocabulary token.

    A word's context vector sums the unit vectors of the model words it co-occurs with more than once,
    weighted by local mutual information. New and known words are compared by the cosine similarity of
    these vectors. A word with no co-occurrences falls back on a small multiple of its own vector, or
    on pseudo-random noise if it has none.
    """
    width = get_vector_dimension(vectors)
    sentences = materialize(posts.select(tokens("text").alias("tokens")))
    new_words = (
        sentences.select(F.explode(F.array_distinct("tokens")).alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") >= least_posts)
        .join(vectors, "word", "left_anti")
    )
    words = materialize(
        new_words.selectExpr("word", "true AS is_new").union(
            vectors.selectExpr("word", "false")
        )
    )
    edges = compute_pmi(sentences, least_together=2, words=words).filter("pmi > 0")
    edges = edges.selectExpr(
        "term AS word", "related AS source", "together * pmi AS weight"
    )
    edges = edges.unionByName(
        words.selectExpr("word", "word AS source", "1e-3 AS weight")
    )
    model = with_vector_norm(vectors, width).select("word", "vector", "length")
    noise_vectors = _init_random_vectors(words, width).withColumn("weight", F.lit(1e-7))

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        parts = messages.selectExpr("word", "vector", "weight / length AS weight")
        return _sum_weighted_vectors(parts.unionByName(noise_vectors), width)

    context_vectors = materialize(
        propagate_values(edges, model, aggregate_messages, passes=1).join(words, "word")
    )
    return nearest_words(
        context_vectors.filter("NOT is_new"), k, heads=context_vectors.filter("is_new")
    ).selectExpr("word", "neighbour_no AS suggestion_no", "synonym", "score")


def _filter_edges_by_words(edges: DataFrame, words: DataFrame) -> DataFrame:
    """Keep the edges with both endpoints in ``words``."""
    for endpoint in ("word", "source"):
        edges = skew_join(
            edges, words.selectExpr(f"word AS {endpoint}"), [endpoint], "left_semi"
        )
    return edges


def _init_random_vectors(words: DataFrame, width: int) -> DataFrame:
    """Hash each word to pseudo-random components between -1 and 1, so retries are deterministic."""
    components_sql = (
        f"transform(sequence(1, {width}), i -> float(xxhash64(word, i) / {2**63}D))"
    )
    return words.selectExpr("word", f"{components_sql} AS vector")


def _sum_weighted_vectors(parts: DataFrame, width: int) -> DataFrame:
    return parts.groupBy("word").agg(
        vector_sum("vector", "weight", width).alias("vector")
    )
