"""Plans for searching, evaluating, adjusting and training the word embeddings used for synonyms."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.operators import (
    approximate_neighbours,
    embedding,
    neighbours,
    synonym_filter,
)
from nearsay.operators.clustering import cluster_vectors
from nearsay.operators.compression import Projection
from nearsay.operators.dictionary import build_file_dictionary
from nearsay.operators.lines import accepted, parse_keyed_lines
from nearsay.operators.statuses import get_searchable_posts
from nearsay.sources.inputs import repartition_if_small, read_input, read_inputs
from nearsay.sources.scratch import materialize, new_scratch_path

_log = logging.getLogger(__name__)


def word_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact ten nearest neighbours of each model word."""
    vectors = read_input(spark, data_dir, "word_vectors")
    nearest = neighbours.nearest_words(vectors, vectors)
    return nearest.select("word", "neighbour_no", "synonym", "score")


def approx_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's ten approximate nearest neighbours without an all-pairs comparison."""
    return approximate_neighbours.nearest_words(
        _read_repartitioned_model(spark, data_dir)
    )


def approx_similar_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all word pairs with cosine similarity >= 0.8 without an all-pairs comparison."""
    return approximate_neighbours.similar_pairs(
        _read_repartitioned_model(spark, data_dir)
    )


def rank_file_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model by ranking each curated synonym among its word's neighbours."""
    lines, vectors = read_inputs(spark, data_dir, "synonym_lines", "word_vectors")
    return neighbours.compute_neighbour_ranks(build_file_dictionary(lines), vectors)


def cluster_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each word to one of 50 clusters and report its squared distance to the centroid.

    Writes the centroids to ``centres``.
    """
    assignments, centroids = cluster_vectors(_read_repartitioned_model(spark, data_dir))
    layouts.CLUSTER_CENTROIDS.at(
        spark, f"{output or new_scratch_path(spark)}/centres"
    ).replace(centroids)
    return assignments


def compress_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project word vectors onto the 16 dimensions that minimize reconstruction error, and report it.

    Writes the ``projection``, which ``Projection.from_row`` can load to transform new words.
    """
    vectors = read_input(spark, data_dir, "word_vectors")
    projection = Projection.fit(vectors)
    table = layouts.PROJECTION.at(
        spark, f"{output or new_scratch_path(spark)}/projection"
    )
    table.replace(projection.as_row(spark))
    return projection.apply(vectors)


def retrofit_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrofit word vectors to their curated synonyms and return one row per vector component.

    Writes the retrofitted ``model``.
    """
    vectors, lines = read_inputs(spark, data_dir, "word_vectors", "synonym_lines")
    retrofitted = embedding.retrofit(vectors, build_file_dictionary(lines))
    layouts.WORD_VECTORS.at(
        spark, f"{output or new_scratch_path(spark)}/model"
    ).replace(retrofitted)
    components = retrofitted.selectExpr(
        "word", "posexplode(vector) AS (offset, component)"
    )
    return components.selectExpr("word", "offset + 1 AS dim_no", "component")


def train_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a vector for each word that occurs at least five times in the keyed corpus.

    Writes the ``model``, ready for a dictionary build.
    """
    lines = repartition_if_small(read_input(spark, data_dir, "keyed_lines"), "line_id")
    model = materialize(embedding.train(accepted(parse_keyed_lines(lines))))
    layouts.WORD_VECTORS.at(
        spark, f"{output or new_scratch_path(spark)}/model"
    ).replace(model)
    return model


def learn_synonyms_for_new_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest ten model words for each frequent out-of-vocabulary token, based on its usage in posts.

    Writes the ``suggestions`` as a dictionary.
    """
    statuses, vectors = read_inputs(spark, data_dir, "statuses", "word_vectors")
    suggestions = materialize(
        embedding.suggest_synonyms_for_new_words(
            get_searchable_posts(statuses), vectors
        )
    )
    layouts.DICTIONARY.at(
        spark, f"{output or new_scratch_path(spark)}/suggestions"
    ).replace(suggestions)
    return suggestions


def learn_synonym_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each dictionary pair's out-of-fold probability of appearing in a curated synonym list.

    Writes the ``classifier``, which ``PairClassifier.from_row`` loads, and its ``quality`` metrics.
    """
    output = output or new_scratch_path(spark)
    pairs, lines, vectors = read_inputs(
        spark, data_dir, "synonym_pairs", "synonym_lines", "word_vectors"
    )
    features = synonym_filter.build_pair_features(pairs, vectors)
    labelled = materialize(
        synonym_filter.label_pairs(features, build_file_dictionary(lines))
    )
    scored, classifier = synonym_filter.cross_fit(labelled)
    layouts.PAIR_CLASSIFIER.at(spark, f"{output}/classifier").replace(
        classifier.as_row(spark)
    )
    metrics_table = layouts.CLASSIFIER_QUALITY.at(spark, f"{output}/quality")
    metrics_table.replace(synonym_filter.evaluate_held_out(scored))
    _log.info("held-out quality: %s", metrics_table.read().first().asDict())
    return scored.select("word", "synonym", "label", "probability")


def _read_repartitioned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "word_vectors"), "word")
