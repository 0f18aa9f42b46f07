"""K-means clustering of L2-normalized word vectors.

Each task finds the nearest centroids of its words with one matrix product, which scales to thousands
of centroids. Only the centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.blocks import sum_over_vectors
from nearsay.operators.matrices import (
    to_list_array,
    shifted_squared_distances,
    to_unit_matrix,
)
from nearsay.operators.neighbours import filter_nonzero_vectors
from nearsay.sources.scratch import materialize


class KMeansStep(NamedTuple):
    """The result of assigning words to ``centres``. ``moved`` counts the words that changed cluster."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    moved: int


def init_centroids(words: DataFrame, k: int) -> np.ndarray:
    """Return up to ``k`` distinct unit vectors, sampled by hash so the result is independent of row order."""
    hashed = words.select(F.xxhash64("vector").alias("lot"), "vector").dropDuplicates(
        ["lot"]
    )
    vectors = hashed.orderBy("lot").limit(2 * k).toArrow()["vector"]
    if not len(vectors):
        return np.zeros((1, 1))
    candidates = to_unit_matrix(vectors)
    _, unique_indices = np.unique(candidates.round(4), axis=0, return_index=True)
    return candidates[np.sort(unique_indices)[:k]]


def update_centroids(
    words: DataFrame, centroids: np.ndarray, before: np.ndarray | None = None
) -> KMeansStep:
    """Run one k-means step, counting reassignments against ``before``. Empty clusters keep their centroid."""

    def compute_cluster_totals(vectors: np.ndarray) -> np.ndarray:
        labels = shifted_squared_distances(vectors, centroids).argmin(axis=1)
        prev_labels = (
            labels
            if before is None
            else shifted_squared_distances(vectors, before).argmin(axis=1)
        )
        totals = np.zeros(shape)
        np.add.at(
            totals,
            labels,
            np.column_stack([vectors, np.ones(len(vectors)), labels != prev_labels]),
        )
        return totals

    shape = (len(centroids), centroids.shape[1] + 2)
    totals = sum_over_vectors(words, compute_cluster_totals, shape)
    sums = totals[:, :-2]
    sizes = totals[:, -2:-1]
    num_reassigned = totals[:, -1].sum()
    means = np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)
    return KMeansStep(
        centroids, means, sizes.ravel().astype(np.int64), int(num_reassigned)
    )


def cluster_vectors(
    vectors: DataFrame,
    k: int = 50,
    unsettled_share: float = 0.02,
    most_steps: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Return the word assignments (``cluster_no``, squared ``distance`` to the centroid) and the centroids.

    Iterates until the fraction of words closer to another centroid is at most ``unsettled_share``.
    Raises ``RuntimeError`` if it does not converge within ``most_steps`` iterations.
    """
    words = materialize(filter_nonzero_vectors(vectors))
    step = update_centroids(words, init_centroids(words, k))
    for _ in range(most_steps):
        next_step = update_centroids(words, step.means, before=step.centres)
        if next_step.moved <= unsettled_share * step.sizes.sum():
            break
        step = next_step
    else:
        raise RuntimeError(f"the themes have not settled after {most_steps} steps")
    assignment_centroids, means, sizes, _ = step

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_unit_matrix(batch["vector"])
            labels = (
                shifted_squared_distances(unit_vectors, assignment_centroids)
                .argmin(axis=1)
                .astype(np.int32)
            )
            distance = np.square(unit_vectors - means[labels]).sum(axis=1)
            yield pa.record_batch(
                {"word": batch["word"], "cluster_no": labels, "distance": distance}
            )

    nonempty = np.flatnonzero(sizes).astype(np.int32)
    centroids = {
        "cluster_no": nonempty,
        "words": sizes[nonempty],
        "centre": to_list_array(means[nonempty]),
    }
    assignments = words.mapInArrow(
        assign_clusters, "word string, cluster_no int, distance double"
    )
    return assignments, vectors.sparkSession.createDataFrame(pa.table(centroids))
