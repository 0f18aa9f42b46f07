"""Word co-occurrence counts and pointwise mutual information (PMI)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import tokens
from nearsay.functions.vectors import SCORE_DECIMALS
from nearsay.operators.joins import skew_join
from nearsay.operators.ranking import top_k
from nearsay.sources.scratch import materialize, materialize_as_table

WINDOW = 5
PAIRS_PER_TASK = 8_000_000


def compute_pmi(
    sentences: DataFrame,
    window: int = WINDOW,
    least_together: int = 1,
    words: DataFrame | None = None,
) -> DataFrame:
    """Compute PMI for pairs of distinct ``tokens`` at most ``window`` positions apart, in both directions.

    Returns ``term``, ``related``, their co-occurrence count ``together`` and their ``pmi``. Each token
    is paired only with the next ``window`` tokens, so the cost is linear in the text length. If ``words``
    is given, all pairs are still counted, but only those with both terms in ``words`` are returned.
    """
    sentences = _repartition_by_pair_count(sentences, window)
    pairs = materialize_as_table(
        sentences.select(
            "tokens", F.posexplode_outer("tokens").alias("offset", "token")
        )
        .selectExpr(
            "token", f"explode(slice(tokens, offset + 2, {window})) AS follower"
        )
        .filter("token <> follower")
        .groupBy(
            F.least("token", "follower").alias("a"),
            F.greatest("token", "follower").alias("b"),
        )
        .agg(F.count("*").alias("together"))
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (term, related)", "together"
    )
    totals = materialize_as_table(
        symmetric_pairs.groupBy("term").agg(F.sum("together").alias("total"))
    )
    grand_total = totals.select(F.sum("total")).scalar()

    # PMI is symmetric, so each pair is joined in one direction only.
    vocab_totals = (
        totals
        if words is None
        else totals.join(words.selectExpr("word AS term"), "term", "left_semi")
    )
    frequent_pairs = pairs.filter(F.col("together") >= least_together)
    for join_key in ("a", "b"):
        frequent_pairs = skew_join(
            frequent_pairs, vocab_totals.toDF(join_key, f"{join_key}_total"), [join_key]
        )
    ratio = (
        F.expr("double(together)") * grand_total / F.expr("double(a_total) * b_total")
    )
    scored = frequent_pairs.withColumn("pmi", F.log(ratio))
    return scored.selectExpr(
        "stack(2, a, b, b, a) AS (term, related)", "together", "pmi"
    )


def _repartition_by_pair_count(sentences: DataFrame, window: int) -> DataFrame:
    """Repartition sentences by estimated pair count, since the pairs take far more memory than the text."""
    num_pairs = window * (sentences.select(F.sum(F.size("tokens"))).first()[0] or 0)
    num_cores = sentences.sparkSession.sparkContext.defaultParallelism
    return sentences.select("tokens").repartition(
        max(num_cores, math.ceil(num_pairs / PAIRS_PER_TASK))
    )


def related_terms(posts: DataFrame, k: int = 10, least_together: int = 5) -> DataFrame:
    """Return each term's top ``k`` words by PMI, among those with at least ``least_together`` co-occurrences."""
    sentences = materialize(posts.select(tokens("text").alias("tokens")))
    scored = compute_pmi(sentences, least_together=least_together)
    scored = scored.withColumn("pmi", F.round("pmi", SCORE_DECIMALS))
    top_terms = top_k(scored, ["term"], [F.desc("pmi"), "related"], k, "related_no")
    return top_terms.select("term", "related_no", "related", "together", "pmi")
