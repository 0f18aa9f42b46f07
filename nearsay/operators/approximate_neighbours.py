"""Approximate nearest neighbour search that compares each word only with words in a few nearby cells.

The unit sphere is partitioned several times into Voronoi cells around random centres. Each word is
indexed in the cell of its nearest centre and probes its few nearest cells. Because the centres are
random, the probability of finding a neighbour depends only on its cosine similarity, not on the size or
clustering of the model. The probe depth can therefore be derived from the minimum similarity of
interest, without sampling the model. All returned scores are exact cosine similarities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.literals import look_up
from nearsay.operators.blocks import (
    BLOCK_ROWS,
    BLOCKS_PER_STRIPE,
    compare_blocks,
    store_blocks,
)
from nearsay.operators.matrices import (
    SCORED_PAIRS_SCHEMA,
    Block,
    ProbePlan,
    Tile,
    to_list_array,
    best_pairs,
    split_batches,
    random_unit_vectors,
    to_unit_matrix,
)
from nearsay.operators.neighbours import (
    DEFAULT_NEIGHBOURS,
    top_k_neighbours,
    filter_nonzero_vectors,
    get_vector_dimension,
)
from nearsay.operators.ranking import top_k
from nearsay.sources.scratch import materialize

RECALL = 0.96

_NUM_PARTITIONINGS = 4
_CELLS_PER_ROOT = 2
_COSINE_GRID = np.linspace(-1, 1, 81).round(3)
_SIMULATED_PAIRS = 2000

_ProbingKernel = Callable[[Block, Iterator[Block], ProbePlan], Iterable[pa.Table]]


def nearest_words(
    vectors: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` nearest words found per word or head, as ``synonym``, ``score``, ``neighbour_no``.

    The first pass searches only a word's own cells. Its k-th score is a lower bound for the true
    neighbours, and sets the probe depth of the second pass. Each is found with probability ``recall``.
    """

    def kernel(
        block: Block, stripe: Iterator[Block], probe_plan: ProbePlan
    ) -> list[pa.Table]:
        return [best_pairs(block, stripe, k, probe_plan)]

    # Among words with identical vectors, only the first k + 1 can appear as neighbours.
    candidates = top_k(
        filter_nonzero_vectors(vectors), ["vector"], ["word"], k + 1, "copy_no"
    ).drop("copy_no")
    index = _CellIndex(materialize(candidates), block_rows)
    heads = filter_nonzero_vectors(vectors if heads is None else heads)
    same_cell_pairs = index.search(
        heads.withColumn("floor", F.lit(-1.0)), np.ones(len(_COSINE_GRID), int), kernel
    )
    first_pass = materialize(top_k_neighbours(same_cell_pairs, k))
    lower_bounds = first_pass.filter(F.col("neighbour_no") == k).selectExpr(
        "word", "score AS floor"
    )
    heads_with_bounds = heads.join(lower_bounds, "word", "left").fillna(-1.0, "floor")
    return top_k_neighbours(
        index.search(heads_with_bounds, index.depths(recall), kernel), k
    )


def similar_pairs(
    vectors: DataFrame,
    min_score: float = 0.8,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the pairs ``word_a < word_b`` with a cosine ``score`` of at least ``min_score``.

    Each pair is found with probability ``recall``, or higher if it scores above the threshold.
    """

    def kernel(
        heads: Block, stripe: Iterator[Block], probe_plan: ProbePlan
    ) -> Iterator[pa.Table]:
        for block in stripe:
            for pairs in Tile(heads, block, probe_plan).at_least(min_score):
                word_cols = pairs["word"], pairs["synonym"]
                ordered = pc.min_element_wise(*word_cols), pc.max_element_wise(
                    *word_cols
                )
                yield pa.table([*ordered, pairs["score"]], pairs.schema)

    words = materialize(filter_nonzero_vectors(vectors))
    index = _CellIndex(words, block_rows)
    heads = words.withColumn("floor", F.lit(min_score))
    return index.search(heads, index.depths(recall), kernel).toDF(
        "word_a", "word_b", "score"
    )


class _CellIndex:
    """An index of a model's words by cell in each partitioning. The cell count grows with the model."""

    def __init__(self, words: DataFrame, block_rows: int) -> None:
        num_words = words.count()
        dim = get_vector_dimension(words)
        num_cells = _CELLS_PER_ROOT * math.isqrt(num_words + 1)
        self._centres = np.stack(
            [
                random_unit_vectors(num_cells, dim, seed)
                for seed in range(_NUM_PARTITIONINGS)
            ]
        )
        self._block_rows = block_rows
        self._stripes = max(1, math.ceil(num_words / block_rows / BLOCKS_PER_STRIPE))
        self._stored = self._store(self._place(words))

    def depths(self, recall: float) -> np.ndarray:
        """Estimate by simulation the probe depth that reaches ``recall`` at each cosine in ``_COSINE_GRID``."""
        centres = self._centres[0]
        dim = self._centres.shape[2]
        base, orthogonal = (
            random_unit_vectors(_SIMULATED_PAIRS, dim, _NUM_PARTITIONINGS + n)
            for n in (0, 1)
        )
        orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
        rotations = np.column_stack([_COSINE_GRID, np.sqrt(1 - _COSINE_GRID**2)])
        required_depths = []
        for plane in np.stack([base, orthogonal], axis=1):
            similarities = plane @ centres.T
            cells = (rotations @ similarities).argmax(axis=1)
            required_depths.append(
                len(centres)
                - np.searchsorted(np.sort(similarities[0]), similarities[0, cells])
            )
        return np.quantile(
            required_depths,
            1 - (1 - recall) ** (1 / _NUM_PARTITIONINGS),
            axis=0,
            method="higher",
        )

    def search(
        self, heads: DataFrame, depths: np.ndarray, kernel: _ProbingKernel
    ) -> DataFrame:
        """Return the distinct pairs found by the kernel. A head's minimum score, ``floor``, sets its probe depth.

        The cells to probe are computed within each head's task, so they are never stored or shuffled.
        """
        centres = self._centres

        def probe(block: Block, stripe: Iterator[Block]) -> Iterable[pa.Table]:
            head_depths = depths[
                np.searchsorted(_COSINE_GRID[1:], block.floors(), side="right")
            ]
            return kernel(
                block, stripe, ProbePlan.to_depths(block, centres, head_depths)
            )

        pairs = compare_blocks(
            heads,
            self._stored,
            self._stripes,
            probe,
            SCORED_PAIRS_SCHEMA,
            self._block_rows,
        )
        return pairs.dropDuplicates(["word", "synonym"])

    def _place(self, words: DataFrame) -> DataFrame:
        """Add a ``cells`` column with each word's nearest cell in every partitioning."""
        all_centres = self._centres

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                unit_vectors = to_unit_matrix(batch["vector"])
                cells = [
                    i * len(centres) + (unit_vectors @ centres.T).argmax(axis=1)
                    for i, centres in enumerate(all_centres)
                ]
                yield batch.append_column(
                    "cells", to_list_array(np.stack(cells, axis=1).astype(np.int32))
                )

        return materialize(
            words.mapInArrow(assign_cells, f"{words.schema.toDDL()}, cells array<int>")
        )

    def _store(self, words_with_cells: DataFrame) -> DataFrame:
        """Lay out the cells contiguously and store them in blocks.

        A large cell spans several blocks. Each partitioning starts a new block, so that no block
        contains duplicate words.
        """
        postings = words_with_cells.selectExpr(
            "word", "vector", "explode(cells) AS cell"
        )
        cells, counts = postings.groupBy("cell").count().toArrow().columns
        sizes = np.ones(_NUM_PARTITIONINGS * self._centres.shape[1], int)
        sizes[cells.to_numpy()] = counts.to_numpy()
        ends = sizes.reshape(_NUM_PARTITIONINGS, -1).cumsum(axis=1)
        num_blocks = math.ceil(ends.max() / self._block_rows)
        starts = (
            ends
            + num_blocks * self._block_rows * np.arange(_NUM_PARTITIONINGS)[:, None]
        ).ravel() - sizes
        offset_sql = f"{look_up(starts, 'cell')} + pmod(xxhash64(word), {look_up(sizes, 'cell')})"
        block = F.expr(f"({offset_sql}) DIV {self._block_rows}")
        return store_blocks(
            postings.withColumn("block", block), _NUM_PARTITIONINGS * num_blocks
        )
