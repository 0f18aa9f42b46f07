"""Matrix operations that Spark tasks run on Arrow batches of vectors."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from nearsay.functions.vectors import SCORE_DECIMALS
from nearsay.operators.sieve import QuantizedPrefilter

# Pickle this module by value with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORED_PAIRS_SCHEMA = "word string, synonym string, score double"
CHUNK_ROWS = 256

_BATCH_ROWS = 1024
_CHUNK_WORDS = 1024
# Scoring a single pair costs about as much as this many entries of a matrix product.
_PAIR_COST = 32
_PAIRS_PER_BATCH = 512
_PREFILTER_ROWS = 1024
_SCALE = 10**SCORE_DECIMALS
_NO_SCORE = -2 * _SCALE

_ComparisonGroups = Iterable[tuple[np.ndarray, np.ndarray]]
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty vector column to a float64 matrix with L2-normalized rows."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = flat.astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_unit_vectors(count: int, width: int, seed: int) -> np.ndarray:
    """Sample unit vectors uniformly on the sphere. The result is deterministic for the given arguments."""
    points = np.random.default_rng([seed, count, width]).standard_normal((count, width))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    rows = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return rows.cast(pa.list_(rows.type.value_type))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches small enough to compare against thousands of centroids at once."""
    for batch in batches:
        yield from (
            batch.slice(offset, _BATCH_ROWS)
            for offset in range(0, len(batch), _BATCH_ROWS)
        )


def shifted_squared_distances(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each unit vector to each centroid, minus 1."""
    distances = unit_vectors @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    return distances


def pack(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes, which :func:`unpack` reads without per-row conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


@dataclass(frozen=True)
class Block:
    """Rows in code point order, with their vector matrix, L2 norms and float32 unit vectors (``units``)."""

    rows: pa.Table
    vectors: np.ndarray
    lengths: np.ndarray
    units: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes | pa.Buffer) -> Block:
        table = unpack(packed)
        vectors = (
            pc.list_flatten(table["vector"])
            .to_numpy(zero_copy_only=False)
            .reshape(len(table), -1)
        )
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        unit_vectors = np.divide(
            vectors, norms[:, None], out=np.empty(vectors.shape, np.float32)
        )
        return cls(table, vectors, norms, unit_vectors)

    def __len__(self) -> int:
        return len(self.rows)

    def floors(self) -> np.ndarray:
        """Return each row's minimum score threshold: the ``floor`` column if present, otherwise -1."""
        thresholds = (
            self.rows["floor"].to_numpy() if "floor" in self.rows.column_names else -1.0
        )
        return np.full(len(self), thresholds)

    def exact_units(self, indices: np.ndarray) -> np.ndarray:
        return self.vectors[indices] / self.lengths[indices, None]


@dataclass(frozen=True)
class ProbePlan:
    """The cells that each head (query word) probes in each partitioning of the vector space.

    A head probes a cell if its similarity to the centroid is at least its cutoff in ``reaches``.
    """

    centres: np.ndarray
    reaches: np.ndarray

    @classmethod
    def to_depths(
        cls, heads: Block, centroids: np.ndarray, depths: np.ndarray
    ) -> ProbePlan:
        """Build a plan in which head ``i`` probes its ``depths[i]`` nearest cells per partitioning.

        A head that would probe more cells in total than one partitioning has scans the first in full instead.
        """
        (num_partitionings, num_cells, _), centroids = (
            centroids.shape,
            centroids.astype(np.float32),
        )
        cutoffs = np.full((num_partitionings, len(heads)), np.inf, np.float32)
        is_full_scan = (depths > 1) & (depths * num_partitionings >= num_cells)
        cutoffs[0, is_full_scan] = -np.inf
        for rows in _split_into_chunks(np.flatnonzero(~is_full_scan), CHUNK_ROWS):
            # Put the cutoff midway between the last probed cell and the next, where rounding matters least.
            boundary = num_cells - depths[rows, None] - [0, 1]
            for partitioning in range(num_partitionings):
                similarities = np.sort(heads.units[rows] @ centroids[partitioning].T)
                cutoffs[partitioning, rows] = np.take_along_axis(
                    similarities, boundary, axis=1
                ).mean(axis=1)
        return cls(centroids, cutoffs)

    def visitors(self, heads: Block, cells: list[int]) -> Iterator[np.ndarray]:
        """Yield the indices of the heads that probe each cell."""
        for chunk in _split_into_chunks(np.array(cells), 32):
            partitionings, cell_indices = np.divmod(chunk, self.centres.shape[1])
            similarities = self.centres[partitionings, cell_indices] @ heads.units.T
            yield from map(np.flatnonzero, similarities >= self.reaches[partitionings])


class _TopKAccumulator:
    """Tracks the top ``k`` columns per row, raising each row's threshold in place to its k-th score."""

    def __init__(self, k: int, thresholds: np.ndarray, num_columns: int) -> None:
        self._k = k
        self._floors = thresholds
        self._size = num_columns
        # Encode score and word in one integer sort key, so tie-breaking costs nothing extra.
        self._keys = np.full(
            (len(thresholds), k), _NO_SCORE * num_columns, dtype=np.int64
        )

    def offer(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate pairs into the top ``k``. The pairs must be sorted by row."""
        k = self._k
        thresholds = self._floors
        size = self._size
        keys = self._keys
        unique_rows, starts, counts = np.unique(
            rows, return_index=True, return_counts=True
        )
        group_ids = np.repeat(np.arange(len(unique_rows)), counts)
        new_keys = np.full(
            (len(unique_rows), counts.max()), _NO_SCORE * size, dtype=np.int64
        )
        new_keys[group_ids, np.arange(len(rows)) - starts[group_ids]] = (
            scores * size + size - 1 - columns
        )
        keys[unique_rows] = np.partition(np.hstack([keys[unique_rows], new_keys]), -k)[
            :, -k:
        ]
        thresholds[unique_rows] = np.maximum(
            thresholds[unique_rows], keys[unique_rows, 0] // size / _SCALE
        )

    def pick_from(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the pairs that meet their row's threshold. The pairs may be unsorted."""
        if len(selected := np.flatnonzero(scores / _SCALE >= self._floors[rows])):
            selected = selected[np.argsort(rows[selected], kind="stable")]
            self.offer(rows[selected], columns[selected], scores[selected])

    def scored(self) -> _ScoredPairs:
        rows, positions = np.nonzero(self._keys > _NO_SCORE * self._size)
        scores, tiebreakers = np.divmod(self._keys[rows, positions], self._size)
        return rows, self._size - 1 - tiebreakers, scores


@dataclass(frozen=True)
class Tile:
    """A tile of the similarity matrix: a block of heads (query words) against a block of candidate words.

    With ``probing``, words have a ``cell``, and each head is compared only with words in the cells it probes.
    With ``word_floors``, a pair qualifies if it meets either its head's or its word's score threshold.
    """

    heads: Block
    words: Block
    probing: ProbePlan | None = None
    word_floors: np.ndarray | None = None

    def best(self, k: int, thresholds: np.ndarray) -> pa.Table:
        """Return each ``head``'s top ``k`` words that meet its threshold, by rounded score, then code point.

        ``thresholds`` is raised in place to the k-th score found for each head.
        """
        accumulator = _TopKAccumulator(k, thresholds, len(self.words))
        for candidates in self._candidates(thresholds, k):
            accumulator.offer(*candidates)
        return self._pairs(*accumulator.scored())

    def best_both_ways(
        self, k: int, thresholds: np.ndarray
    ) -> tuple[pa.Table, pa.Table]:
        """Return :meth:`best` for this tile and for its transpose, sharing the matrix products."""
        forward = _TopKAccumulator(k, thresholds, len(self.words))
        reverse = _TopKAccumulator(k, self.word_floors, len(self.heads))
        for rows, columns, scores in self._candidates(thresholds, k):
            forward.pick_from(rows, columns, scores)
            reverse.pick_from(columns, rows, scores)
        return self._pairs(*forward.scored()), Tile(self.words, self.heads)._pairs(
            *reverse.scored()
        )

    def at_least(self, min_score: float) -> Iterator[pa.Table]:
        """Yield the pairs whose rounded score is at least ``min_score``, in batches of bounded size."""
        for candidates in self._candidates(
            np.full(len(self.heads), np.clip(min_score, -1.0, 1.0))
        ):
            pairs = resolve_head_words(self.heads.rows, self._pairs(*candidates))
            yield pairs.filter(pc.greater_equal(pairs["score"], min_score))

    def count_better(self) -> pa.Table:
        """For each ``synonym`` in a head's ``listed`` array, count the higher-scoring words as ``better``."""
        lists = self.heads.rows["listed"].combine_chunks()
        entries = lists.flatten()
        parents = pc.list_parent_indices(lists).to_numpy()
        thresholds = np.rint(entries.field("score").to_numpy() * _SCALE)[:, None] + 0.5
        counts = np.zeros(len(entries), dtype=np.int64)
        heads, words = (
            to_unit_matrix(block.rows["vector"]) for block in (self.heads, self.words)
        )
        all_pairs = [(np.arange(len(heads)), np.arange(len(words)))]
        for rows, _, scores in self._strips(
            heads * _SCALE, words, all_pairs, CHUNK_ROWS
        ):
            span = slice(*np.searchsorted(parents, [rows[0], rows[-1] + 1]))
            counts[span] += np.count_nonzero(
                scores[parents[span] - rows[0]] >= thresholds[span], axis=1
            )
        columns = [self.heads.rows["word"].take(parents), *entries.flatten(), counts]
        return pa.table(columns, ["word", "synonym", "score", "better"])

    def _candidates(
        self, thresholds: np.ndarray, k: int | None = None
    ) -> Iterator[_ScoredPairs]:
        """Yield pairs that meet their head's threshold and may be in its top ``k``, sorted by head.

        A float32 pass prunes pairs that miss the threshold by more than its rounding error.
        The few remaining pairs are rescored in float64, then scaled and rounded.
        """
        for rows, columns, cosines in self._screened(thresholds, k):
            scores = np.rint(cosines * _SCALE).astype(np.int64)
            meets_threshold = scores / _SCALE >= self._least(thresholds[rows], columns)
            if meets_threshold.any():
                yield rows[meets_threshold], columns[meets_threshold], scores[
                    meets_threshold
                ]

    def _least(self, thresholds: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the minimum qualifying score for each pair, given its head's threshold."""
        return (
            thresholds
            if self.word_floors is None
            else np.minimum(thresholds, self.word_floors[columns])
        )

    def _screened(
        self, thresholds: np.ndarray, k: int | None
    ) -> Iterator[_ScoredPairs]:
        """Return the pairs that pass the float32 filter, with their float64 cosine similarities."""
        tolerance = (self.heads.units.shape[1] + 4) * np.finfo(
            np.float32
        ).eps + 2 / _SCALE
        if self.probing is None:
            return self._sieved(thresholds, k, tolerance)
        words_by_cell = _group_indices_by_value(self.words.rows["cell"].to_numpy())
        groups = zip(
            self.probing.visitors(self.heads, list(words_by_cell)),
            words_by_cell.values(),
        )
        return self._multiplied(groups, thresholds, k, tolerance)

    def _sieved(
        self, thresholds: np.ndarray, k: int | None, tolerance: float
    ) -> Iterator[_ScoredPairs]:
        """Score prefiltered pairs, falling back to a full product for heads with too many candidates."""
        prefilter = QuantizedPrefilter(self.words.units, self.word_floors)
        self_columns = self._own_columns()
        fallback_heads = []
        for heads in _split_into_chunks(
            np.argsort(thresholds, kind="stable"), _PREFILTER_ROWS
        ):
            candidates = prefilter.passing(
                self.heads.units[heads],
                thresholds[heads] - tolerance,
                1 / (2 * _PAIR_COST),
            )
            if candidates is None:
                fallback_heads.append(heads)
                continue
            rows = heads[candidates[0]]
            columns = candidates[1]
            approx_scores = np.empty(len(rows), np.float32)
            for start in range(0, len(rows), _PAIRS_PER_BATCH):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                operands = self.heads.units.take(
                    rows[batch], axis=0
                ), self.words.units.take(columns[batch], axis=0)
                approx_scores[batch] = np.einsum("ij,ij->i", *operands)
            selected = np.flatnonzero(
                approx_scores >= self._least(thresholds[rows], columns) - tolerance
            )
            selected = selected[columns[selected] != self_columns[rows[selected]]]
            for batch in _split_into_chunks(
                selected[np.argsort(rows[selected])], 4 * _PAIRS_PER_BATCH
            ):
                yield self._with_cosines([(rows[batch], columns[batch])])
        if fallback_heads:
            group = np.sort(np.concatenate(fallback_heads)), np.arange(len(self.words))
            yield from self._multiplied([group], thresholds, k, tolerance)

    def _multiplied(
        self,
        groups: _ComparisonGroups,
        thresholds: np.ndarray,
        k: int | None,
        tolerance: float,
    ) -> Iterator[_ScoredPairs]:
        """Score and filter all pairs in each comparison group by matrix multiplication.

        In a large model most chunks produce only a few candidates, so these are buffered across chunks.
        """
        chunks = self._strips(self.heads.units, self.words.units, groups, _CHUNK_WORDS)
        buffer, num_buffered = [], 0
        for rows, columns, approx_scores in chunks:
            min_scores = thresholds[rows].astype(np.float32)
            if k and len(columns) > k and (is_unset := min_scores <= -1).any():
                min_scores[is_unset] = np.partition(approx_scores[is_unset], -k)[:, -k]
            row_idx, col_idx = _find_threshold_indices(
                approx_scores, self._least(min_scores[:, None], columns) - tolerance
            )
            if len(row_idx) * _PAIR_COST > approx_scores.size:
                cosines = (
                    self.heads.exact_units(rows) @ self.words.exact_units(columns).T
                )
                yield rows[row_idx], columns[col_idx], cosines[row_idx, col_idx]
            elif len(row_idx) >= _PAIRS_PER_BATCH:
                yield self._with_cosines([(rows[row_idx], columns[col_idx])])
            elif len(row_idx):
                buffer.append((rows[row_idx], columns[col_idx]))
                num_buffered += len(row_idx)
                if num_buffered >= _PAIRS_PER_BATCH:
                    yield self._with_cosines(buffer)
                    buffer, num_buffered = [], 0
        if buffer:
            yield self._with_cosines(buffer)

    def _with_cosines(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> _ScoredPairs:
        """Sort (head, word) index pairs by head and compute their float64 cosine similarities."""
        rows, columns = map(np.concatenate, zip(*pairs))
        order = np.argsort(rows, kind="stable")
        rows, columns = rows[order], columns[order]
        dots = np.einsum(
            "ij,ij->i",
            self.heads.vectors[rows],
            self.words.vectors[columns],
            dtype=np.float64,
        )
        return (
            rows,
            columns,
            dots / (self.heads.lengths[rows] * self.words.lengths[columns]),
        )

    def _strips(
        self,
        heads: np.ndarray,
        words: np.ndarray,
        groups: _ComparisonGroups,
        chunk_size: int,
    ) -> Iterator[_ScoredPairs]:
        """Yield cache-sized chunks of a matrix product, with their head and word indices in ascending order.

        Self-pairs are masked with a sentinel score below any valid cosine.
        """
        self_columns = self._own_columns()
        for all_rows, all_columns in groups:
            word_chunks = [
                (columns, words[columns].T)
                for columns in _split_into_chunks(all_columns, chunk_size)
            ]
            for rows in _split_into_chunks(
                all_rows, CHUNK_ROWS * chunk_size // len(word_chunks[0][0])
            ):
                head_chunk = heads[rows]
                chunk_self_columns = self_columns[rows]
                for columns, word_chunk in word_chunks:
                    scores = head_chunk @ word_chunk
                    positions = np.minimum(
                        np.searchsorted(columns, chunk_self_columns), len(columns) - 1
                    )
                    is_self_pair = columns[positions] == chunk_self_columns
                    scores[is_self_pair, positions[is_self_pair]] = _NO_SCORE
                    yield rows, columns, scores

    def _own_columns(self) -> np.ndarray:
        """Return each head's index in the word block, or -1 if it is absent."""
        return (
            pc.index_in(self.heads.rows["word"], self.words.rows["word"])
            .fill_null(-1)
            .to_numpy()
        )

    def _pairs(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        synonyms = self.words.rows["word"].take(columns)
        return pa.table({"head": rows, "synonym": synonyms, "score": scores / _SCALE})


def best_pairs(
    heads: Block, blocks: Iterable[Block], k: int, probe_plan: ProbePlan | None = None
) -> pa.Table:
    """Return each head's top ``k`` words across one or more blocks, processing one block at a time."""
    thresholds = heads.floors()
    candidates = []
    num_unmerged = 0
    for words in blocks:
        candidates.append(Tile(heads, words, probe_plan).best(k, thresholds))
        num_unmerged += len(candidates[-1])
        if 2 * num_unmerged > k * len(heads):
            candidates = [select_top_k_pairs(candidates, k, thresholds)]
            num_unmerged = 0
    return resolve_head_words(heads.rows, select_top_k_pairs(candidates, k, thresholds))


def select_top_k_pairs(
    candidates: list[pa.Table], k: int, thresholds: np.ndarray
) -> pa.Table:
    """Return the top ``k`` distinct pairs per head, raising its threshold in place to the k-th score."""
    order = [("head", "ascending"), ("score", "descending"), ("synonym", "ascending")]
    pairs = pa.concat_tables(candidates).combine_chunks().sort_by(order)
    heads = pairs["head"].to_numpy()
    synonyms = pairs["synonym"]
    is_first = np.ones(len(pairs), bool)
    is_first[1:] = (heads[1:] != heads[:-1]) | pc.not_equal(
        synonyms[1:], synonyms[:-1]
    ).to_numpy()
    pairs = pairs.filter(is_first)
    heads = heads[is_first]
    ranks = np.arange(len(heads)) - np.searchsorted(heads, heads)
    thresholds[heads[ranks == k - 1]] = pairs["score"].to_numpy()[ranks == k - 1]
    return pairs.filter(ranks < k)


def resolve_head_words(heads: pa.Table, pairs: pa.Table) -> pa.Table:
    """Replace each pair's ``head`` index with the corresponding ``word``."""
    return pairs.set_column(0, "word", heads["word"].take(pairs["head"]))


def _find_threshold_indices(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Locate scores that meet a per-row or per-element threshold. Most rows are pruned by their maximum."""
    rows = np.flatnonzero(np.fmax.reduce(scores, axis=1) >= thresholds.min(axis=1))
    row_idx, col_idx = np.divmod(
        np.flatnonzero(scores[rows] >= thresholds[rows]), scores.shape[1]
    )
    return rows[row_idx], col_idx


def _split_into_chunks(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))
