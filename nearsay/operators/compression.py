"""Dimensionality reduction of word vectors using principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearsay.operators.blocks import sum_over_vectors
from nearsay.operators.matrices import to_list_array, to_unit_matrix
from nearsay.operators.neighbours import filter_nonzero_vectors, get_vector_dimension


@dataclass(frozen=True)
class Projection:
    """A PCA projection: the mean of a model's unit vectors and orthonormal components, one per row."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, num_components: int = 16) -> Projection:
        """Fit the top ``num_components`` principal components with a single distributed aggregation."""

        def compute_moments(unit_vectors: np.ndarray) -> np.ndarray:
            # Append a column of ones so that one product gives the count, the sums and the cross products.
            augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
            return augmented.T @ augmented

        size = get_vector_dimension(vectors) + 1
        sums = sum_over_vectors(
            filter_nonzero_vectors(vectors), compute_moments, (size, size)
        )
        means = sums / max(sums[-1, -1], 1)
        mean = means[-1, :-1]
        _, eigenvectors = np.linalg.eigh(means[:-1, :-1] - np.outer(mean, mean))
        return cls(mean, eigenvectors.T[::-1][:num_components].copy())

    @classmethod
    def from_row(cls, df: DataFrame) -> Projection:
        """Load a projection serialized by :meth:`as_row`."""
        mean, directions = df.select("mean", "directions").first()
        return cls(np.array(mean), np.array(directions))

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Serialize the projection as a single row, so it can be stored and applied to new words."""
        row = pa.table(
            {"mean": [self.mean.tolist()], "directions": [self.directions.tolist()]}
        )
        return spark.createDataFrame(row)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return each word's ``reduced`` vector, with the squared norms of its centred vector and residual."""
        mean, directions = self.mean, self.directions

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centred = to_unit_matrix(batch["vector"]) - mean
                reduced = centred @ directions.T
                squared_length = np.square(centred).sum(axis=1)
                yield pa.record_batch(
                    {
                        "word": batch["word"],
                        "squared_length": squared_length,
                        "reduced": to_list_array(reduced),
                        "residual": squared_length - np.square(reduced).sum(axis=1),
                    }
                )

        return filter_nonzero_vectors(vectors).mapInArrow(
            project,
            "word string, squared_length double, reduced array<double>, residual double",
        )
