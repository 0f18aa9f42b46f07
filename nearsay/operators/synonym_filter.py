"""A classifier, trained on curated synonym lists, that predicts which dictionary pairs are true synonyms."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.operators.dictionary import FILE_SCORE
from nearsay.operators.joins import skew_join
from nearsay.operators.neighbours import with_cosines
from nearsay.session import run_concurrently

NUM_FOLDS = 4

# No feature depends on the curated lists, so later loads can be scored without them.
FEATURES = (
    "cosine",
    "cosine * cosine",
    "score",
    f"score = {FILE_SCORE}",
    "is_mutual",
    "contains(synonym, word)",
    "contains(word, synonym)",
    "synonym <> lower(synonym)",
    "contains(synonym, '_')",
)


@dataclass(frozen=True)
class PairClassifier:
    """A logistic regression with one weight for each of ``FEATURES``."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> PairClassifier:
        # One all-zero example per class acts as a prior, so small or single-class training sets still fit.
        prior = labelled.sparkSession.range(0, 2, 1, 1).selectExpr(
            f"array_repeat(0D, {len(FEATURES)}) AS features", "int(id) AS label"
        )
        examples = labelled.select("features", "label").union(prior)
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-2
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    @classmethod
    def from_row(cls, model_df: DataFrame) -> PairClassifier:
        """Load a classifier serialized by :meth:`as_row`."""
        return cls(*model_df.select("intercept", "weights").first())

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for scoring later dictionary loads."""
        return spark.createDataFrame(pa.Table.from_pylist([asdict(self)]))

    def probability(self) -> Column:
        """Return the probability that a pair is a true synonym, computed from its ``features`` column."""
        terms = "".join(
            f" + {weight!r}D * features[{i}]" for i, weight in enumerate(self.weights)
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D{terms})))")


def build_pair_features(dictionary: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``cosine`` and ``features`` for each dictionary pair of distinct in-vocabulary words."""
    reversed_pairs = dictionary.selectExpr(
        "synonym AS word", "word AS synonym", "true AS is_mutual"
    )
    return (
        with_cosines(dictionary.filter("word <> synonym"), vectors)
        .join(reversed_pairs, ["word", "synonym"], "left")
        .fillna(False, "is_mutual")
        .selectExpr(
            "word",
            "synonym",
            "cosine",
            f"array({', '.join(f'double({feature})' for feature in FEATURES)}) AS features",
        )
    )


def label_pairs(pairs: DataFrame, curated_pairs: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a curated pair, 0 for any other pair whose word has a curated list, else null."""
    curated_words = curated_pairs.selectExpr("word", "0 AS unlisted").distinct()
    pairs = skew_join(pairs, curated_words, ["word"], "left")
    pairs = pairs.join(
        curated_pairs.selectExpr("word", "synonym", "1 AS listed"),
        ["word", "synonym"],
        "left",
    )
    return pairs.withColumn("label", F.coalesce("listed", "unlisted")).drop(
        "listed", "unlisted"
    )


def cross_fit(
    pairs: DataFrame, num_folds: int = NUM_FOLDS
) -> tuple[DataFrame, PairClassifier]:
    """Return the pairs with an out-of-fold ``probability``, and a model fitted on all labels for later loads.

    Words are assigned to folds by hash. Each pair is scored by the model fitted on the other folds,
    which prevents label leakage between pairs with the same ``word``.
    """
    pairs = pairs.withColumn("fold", F.pmod(F.xxhash64("word"), F.lit(num_folds)))
    labelled = pairs.filter("label IS NOT NULL")
    training_sets = [
        labelled.filter(F.col("fold") != fold) for fold in range(num_folds)
    ] + [labelled]
    fit_jobs = (partial(PairClassifier.fit, examples) for examples in training_sets)
    *fold_models, final_model = run_concurrently(pairs.sparkSession, *fit_jobs)
    predictions = (
        F.when(F.col("fold") == fold, model.probability())
        for fold, model in enumerate(fold_models)
    )
    return (
        pairs.withColumn("probability", F.coalesce(*predictions)).drop("fold"),
        final_model,
    )


def evaluate_held_out(scored: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the held-out probabilities, with cosine as a baseline."""
    labelled = scored.filter("label IS NOT NULL")
    has_both_labels = labelled.select("label").distinct().count() == 2

    def compute_auc(score_col: str) -> Column:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        return F.lit(evaluator.evaluate(labelled) if has_both_labels else None).cast(
            "double"
        )

    auc_jobs = (
        partial(compute_auc, score_col) for score_col in ("probability", "cosine")
    )
    model_auc, cosine_auc = run_concurrently(scored.sparkSession, *auc_jobs)
    return labelled.select(
        F.count("*").alias("labelled_pairs"),
        F.avg("label").alias("mean_label"),
        F.avg("probability").alias("mean_probability"),
        model_auc.alias("area_under_roc"),
        cosine_auc.alias("cosine_area_under_roc"),
    )
