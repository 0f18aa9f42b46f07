"""Exact nearest-neighbour search over a word model, a table of ``word`` and ``vector``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.vectors import cosine, is_nonzero, l2_norm
from nearsay.operators.blocks import BLOCK_ROWS, compare_all
from nearsay.operators.joins import skew_join
from nearsay.operators.matrices import SCORED_PAIRS_SCHEMA, Tile, best_pairs
from nearsay.operators.mutual import knn_self_join, choose_block_count
from nearsay.operators.ranking import top_k
from nearsay.sources.scratch import materialize

DEFAULT_NEIGHBOURS = 10

_SYNONYMS_PER_HEAD = 128
# Up to this many blocks, the symmetric self-join saves too little to justify its extra stages.
_SMALL_BLOCK_COUNT = 4


def filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``word`` and ``vector``, dropping zero vectors because their cosine is undefined."""
    return vectors.filter(is_nonzero("vector")).select("word", "vector")


def with_vector_norm(vectors: DataFrame, width: int) -> DataFrame:
    """Drop zero vectors and add each remaining vector's L2 norm as ``length``."""
    return vectors.filter(is_nonzero("vector")).withColumn(
        "length", l2_norm("vector", width)
    )


def get_vector_dimension(vectors: DataFrame) -> int:
    """Return the dimension shared by all vectors in the model, or 1 if the model is empty."""
    first_row = vectors.select(F.size("vector")).first()
    return first_row[0] if first_row else 1


def with_cosines(pairs: DataFrame, vectors: DataFrame, how: str = "inner") -> DataFrame:
    """Add each pair's vectors, ``of_word`` and ``of_synonym``, and their ``cosine`` similarity."""
    width = get_vector_dimension(vectors)
    model = with_vector_norm(vectors, width).select("word", "vector", "length")
    for side in ("word", "synonym"):
        pairs = skew_join(
            pairs, model.toDF(side, f"of_{side}", f"{side}_length"), [side], how
        )
    score = cosine("of_word", "of_synonym", "word_length * synonym_length", width)
    return pairs.withColumn("cosine", score).drop("word_length", "synonym_length")


def nearest_words(
    heads: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each head's ``k`` nearest other words by cosine similarity, as ``synonym`` and ``score``.

    Pass the same DataFrame twice for a self-join, which scores each pair only once on large models.
    """
    if (
        heads is vectors
        and (num_blocks := math.ceil(vectors.count() / block_rows)) > _SMALL_BLOCK_COUNT
    ):
        return top_k_neighbours(
            knn_self_join(
                filter_nonzero_vectors(vectors),
                k,
                choose_block_count(vectors, num_blocks),
            ),
            k,
        )
    stripe_candidates = compare_all(
        filter_nonzero_vectors(heads),
        filter_nonzero_vectors(vectors),
        lambda block, stripe: [best_pairs(block, stripe, k)],
        SCORED_PAIRS_SCHEMA,
        block_rows,
    )
    return top_k_neighbours(stripe_candidates, k)


def top_k_neighbours(scored_pairs: DataFrame, k: int) -> DataFrame:
    """Return each word's top ``k`` pairs, ranked as ``neighbour_no`` by score, then by code point."""
    return top_k(
        scored_pairs, ["word"], [F.desc("score"), "synonym"], k, "neighbour_no"
    )


def compute_neighbour_ranks(
    pairs: DataFrame, vectors: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Rank each synonym among its word's neighbours by counting higher scores, which avoids a sort.

    Each word is compared with the vocabulary once per shard of its synonyms, rather than once per synonym.
    """
    scored_pairs = with_cosines(pairs.filter("word <> synonym"), vectors)
    scored_pairs = materialize(
        scored_pairs.selectExpr("word", "synonym", "cosine AS score")
    )
    shard_counts = scored_pairs.groupBy("word").agg(
        F.ceil(F.count("*") / _SYNONYMS_PER_HEAD).alias("shards")
    )
    synonym_lists = (
        skew_join(scored_pairs, shard_counts, ["word"])
        .groupBy("word", F.pmod(F.xxhash64("synonym"), F.col("shards")).alias("shard"))
        .agg(F.collect_list(F.struct("synonym", "score")).alias("listed"))
    )
    tile_counts = compare_all(
        materialize(synonym_lists.join(filter_nonzero_vectors(vectors), "word")),
        filter_nonzero_vectors(vectors),
        lambda block, stripe: (Tile(block, words).count_better() for words in stripe),
        f"{SCORED_PAIRS_SCHEMA}, better bigint",
        block_rows,
    )
    return tile_counts.groupBy("word", "synonym", "score").agg(
        F.expr("1 + sum(better) AS neighbour_no")
    )
