"""Relevance ranking of each query's matches, by BM25 or embedding similarity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import tokens
from nearsay.functions.vectors import SCORE_DECIMALS, cosine, l2_norm, vector_sum
from nearsay.operators.index import build_postings
from nearsay.operators.joins import fan_out_join, replicate_to_partitions, skew_join
from nearsay.operators.matching import match
from nearsay.operators.neighbours import with_vector_norm, get_vector_dimension
from nearsay.operators.ranking import top_k
from nearsay.operators.registry import explode_query_terms
from nearsay.sources.scratch import materialize

# Target number of vector lookups (tokens plus matches) per task.
LOOKUPS_PER_PARTITION = 5_000_000

_BYTES_PER_TOKEN = 7


def best_by_bm25(
    posts: DataFrame, registry: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return each query's top ``k`` posts by Okapi BM25, summed over the distinct matching terms."""
    tokenized = materialize(posts.select("id", tokens("text").alias("tokens")))
    num_posts, mean_length = tokenized.selectExpr(
        "count(*)", "avg(size(tokens))"
    ).first()
    terms = explode_query_terms(registry)
    occurrences = tokenized.selectExpr(
        "id", "size(tokens) AS length", "explode(tokens) AS term"
    )
    term_freqs = (
        fan_out_join(occurrences, terms.select("term").distinct(), ["term"])
        .groupBy("term", "id", "length")
        .agg(F.count("*").alias("frequency"))
    )
    doc_freq = F.count("*")
    idf = term_freqs.groupBy("term").agg(
        F.log(1 + (num_posts - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    term_freq = F.col("frequency")
    relative_length = F.col("length") / (mean_length or 1.0)
    saturation = (k1 + 1) * term_freq / (term_freq + k1 * (1 - b + b * relative_length))
    weights = skew_join(term_freqs, idf, ["term"]).select(
        "term", "id", (F.col("rarity") * saturation).alias("weight")
    )
    scores = (
        fan_out_join(weights, terms, ["term"])
        .groupBy("query_id", "id")
        .agg(F.round(F.sum("weight"), SCORE_DECIMALS).alias("score"))
    )
    return _best(scores, k)


def best_by_meaning(
    posts: DataFrame, registry: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's top ``k`` matches by cosine similarity between the post and body embeddings.

    A post's embedding is the sum of its normalized word vectors. Posts are hash-partitioned to bound
    task size, and each partition receives one copy of the vectors it needs. Embeddings are computed and
    scored within the partition, so no vector is shuffled per token or per match.
    """
    dim = get_vector_dimension(vectors)
    model = materialize(
        with_vector_norm(vectors, dim).selectExpr("word AS term", "vector", "length")
    )
    queries = materialize(
        skew_join(registry.withColumn("term", F.get("terms", 0)), model, ["term"])
    )
    posts = materialize(posts.select("id", "text"))
    matches = materialize(match(posts, queries))
    text_bytes = posts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = posts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores,
        math.ceil(
            (text_bytes / _BYTES_PER_TOKEN + matches.count()) / LOOKUPS_PER_PARTITION
        ),
    )

    def partition_by_post_id(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "part", F.pmod(F.hash("id"), num_partitions)
        ).repartitionById(num_partitions, "part")

    postings = build_postings(partition_by_post_id(posts))
    matches = partition_by_post_id(matches)
    post_embeddings = (
        postings.join(
            replicate_to_partitions(model, postings, ["term"], num_partitions),
            ["part", "term"],
        )
        .withColumn("weight", 1 / F.col("length"))
        .groupBy("part", "id")
        .agg(vector_sum("vector", "weight", dim).alias("meaning"))
        .withColumn("meaning_length", l2_norm("meaning", dim))
    )
    body_embeddings = replicate_to_partitions(
        queries.select("query_id", "vector", "length"),
        matches,
        ["query_id"],
        num_partitions,
    )
    matches = matches.join(post_embeddings.hint("merge"), ["part", "id"]).join(
        body_embeddings, ["part", "query_id"]
    )
    score = cosine("meaning", "vector", "meaning_length * length", dim)
    # A post whose vectors sum to zero has a null score, which sorts last.
    return _best(matches.select("query_id", "id", score.alias("score")), k).filter(
        "score IS NOT NULL"
    )


def _best(scores: DataFrame, k: int) -> DataFrame:
    top_hits = top_k(scores, ["query_id"], [F.desc("score"), "id"], k, "hit_no")
    return top_hits.select("query_id", "hit_no", "id", "score")
