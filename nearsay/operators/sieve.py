"""A similarity prefilter for unit vectors, with no false negatives and half the cost of exact products.

Vectors are quantized to small integers whose dot products fit in 13 bits. Four query vectors can then be
packed into separate lanes of a double, and one matrix product evaluates all four without rounding error.
Two extra components bias each lane so that its high bit indicates whether the pair could reach the query's
similarity threshold, allowing for the worst-case quantization error of both vectors.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LANES = 4
_LANE_BITS = 13
_LANE_HIGH_BIT = 2 ** (_LANE_BITS - 1)
_LANE_MULTIPLIERS = 2 ** (_LANE_BITS * np.arange(_LANES, dtype=np.int64))
_HIGH_BIT_MASKS = _LANE_HIGH_BIT * _LANE_MULTIPLIERS
# In [2**52, 2**53), a double's mantissa bits equal the low 52 bits of its integer value.
_INTEGER_BITS = 2**52
# The norm that vectors are scaled to before rounding. Its square leaves headroom in a lane for the offset.
_QUANTIZED_NORM = 50
_CHUNK_WORDS = 512
# Similarly spelled words are clustered together, so a single chunk gives a poor estimate of the pass rate.
_WARMUP_WORDS = 1024


class QuantizedPrefilter:
    """Quantized unit word vectors for prefiltering against successive batches of query vectors.

    If the words also have ``thresholds``, a pair only needs to reach the lower of its two thresholds.
    Each chunk of words uses its minimum threshold, so the words are sorted by threshold.
    """

    def __init__(self, words: np.ndarray, thresholds: np.ndarray | None = None) -> None:
        thresholds = np.full(len(words), np.inf) if thresholds is None else thresholds
        self._order = np.argsort(-thresholds, kind="stable")
        self._firsts = range(0, len(words), _CHUNK_WORDS)
        self._floors = np.minimum.reduceat(thresholds[self._order], self._firsts)
        self._words = np.ones((len(words), words.shape[1] + 2))
        self._length = self._error = 0.0
        for start in self._firsts:
            chunk = slice(start, start + _CHUNK_WORDS)
            quantized, norms, errors = _quantize(words.take(self._order[chunk], axis=0))
            # Bias each word's dot products by its worst-case quantization error for a query of nominal norm.
            self._words[chunk, :-2], self._words[chunk, -2] = quantized, np.ceil(
                _QUANTIZED_NORM * errors
            )
            self._length, self._error = max(self._length, norms.max()), max(
                self._error, errors.max()
            )

    def passing(
        self, queries: np.ndarray, thresholds: np.ndarray, most_share: float
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the query and word indices of all pairs whose cosine reaches the query's threshold.

        May include false positives. Returns ``None`` once the pass rate exceeds roughly ``most_share``.
        """
        if (packed := self._laid_out(queries, thresholds)) is None:
            return None
        lanes, offsets = packed
        mask = _HIGH_BIT_MASKS.sum()
        hit_indices = []
        hit_bits = []
        hit_count = 0
        products = np.empty((_CHUNK_WORDS, lanes.shape[1]))
        for start, offset in zip(self._firsts, offsets):
            words, lanes[-1] = self._words[start : start + _CHUNK_WORDS], offset
            bits = (
                np.matmul(words, lanes, out=products[: len(words)])
                .view(np.int64)
                .ravel()
            )
            bits &= mask
            (chunk_hits,) = (bits != 0).nonzero()
            hit_count += len(chunk_hits)
            if hit_count > most_share * len(queries) * min(
                start + _WARMUP_WORDS, len(self._words)
            ):
                return None
            hit_indices.append(chunk_hits + start * lanes.shape[1])
            hit_bits.append(bits[chunk_hits])
        entries, lane = np.divmod(
            np.flatnonzero(np.concatenate(hit_bits)[:, None] & _HIGH_BIT_MASKS != 0),
            _LANES,
        )
        word_indices, query_groups = np.divmod(
            np.concatenate(hit_indices)[entries], lanes.shape[1]
        )
        return query_groups * _LANES + lane, self._order[word_indices]

    def _laid_out(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the packed queries and their per-chunk offsets, or ``None`` if a lane could overflow."""
        quantized, norms, errors = _quantize(queries)
        thresholds = np.minimum(thresholds, self._floors[:, None])
        # Cauchy-Schwarz bounds both the quantization error of a dot product and the product itself.
        error_bound = (
            _QUANTIZED_NORM * errors
            + np.maximum(norms - _QUANTIZED_NORM, 0) * self._error
        )
        cutoffs = np.floor(_QUANTIZED_NORM**2 * thresholds - error_bound) - 1
        headroom = _LANE_HIGH_BIT - 1 - np.ceil(norms * self._length)
        cutoffs = np.minimum(cutoffs, headroom)
        if not (cutoffs >= np.ceil(_QUANTIZED_NORM * self._error) - headroom).all():
            return None
        lanes = _pack_lanes(np.vstack([quantized.T, np.ones((2, len(queries)))]))
        return lanes, _pack_lanes(_LANE_HIGH_BIT - cutoffs) + _INTEGER_BITS


def _pack_lanes(columns: np.ndarray) -> np.ndarray:
    """Pack every four columns into one, zero-padding as needed."""
    padded = np.pad(columns, [(0, 0), (0, -columns.shape[1] % _LANES)])
    return (padded.reshape(-1, _LANES) @ _LANE_MULTIPLIERS).reshape(len(columns), -1)


def _quantize(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quantized vectors, their norms and the norms of their quantization errors.

    Non-finite components are zeroed because a NaN would corrupt all four lanes.
    """
    scaled = np.multiply(unit_vectors, _QUANTIZED_NORM, dtype=np.float64)
    scaled[~np.isfinite(unit_vectors)] = 0
    quantized = np.rint(scaled)
    residuals = np.subtract(quantized, scaled, out=scaled)
    return (
        quantized,
        np.sqrt(np.vecdot(quantized, quantized)),
        np.sqrt(np.vecdot(residuals, residuals)),
    )
