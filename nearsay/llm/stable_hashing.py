"""Multi-probe p-stable locality-sensitive hashing of unit vectors (Datar et al. 2004, Lv et al. 2007).

Each hash function projects a vector onto a Gaussian direction and quantizes the result into slots. A
table's bucket key combines the slots of several hash functions. Neighbours outside a query's bucket
are most likely just across its nearest slot boundaries, so those buckets are also probed, in
descending order of success probability.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass
class StableHasher:
    dimensions: int
    tables: int
    hashes: int
    width: float
    probes: int
    seed: int

    def __post_init__(self) -> None:
        if not self.hashes:
            self.tables = 1
        rng = np.random.default_rng(self.seed)
        tables = self.tables
        hashes = self.hashes
        self._directions = (
            rng.standard_normal((tables, self.dimensions, hashes)) / self.width
        )
        self._shifts = rng.random((tables, 1, hashes))
        # A bucket key is a random linear combination of slots, so moving to an adjacent slot is one addition.
        self._factors = rng.integers(-(2**63), 2**63, (tables, 1, hashes))
        self._salts = rng.integers(-(2**63), 2**63, (tables, 1))
        self._perturbations = perturbation_sets(hashes, self.probes)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key, indexed by ``[table, vector]``."""
        slots = np.floor(self._project(unit_vectors)).astype(np.int64)
        return (slots * self._factors).sum(axis=2) + self._salts

    def probed_buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe as ``[table, vector, probe]``, each vector's own bucket first."""
        fractions = self._project(unit_vectors) % 1
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2
        )
        deltas = np.take_along_axis(
            np.concatenate([-self._factors, self._factors], axis=2), boundary_order, 2
        )
        return self.buckets(unit_vectors)[..., None] + deltas @ self._perturbations.T

    def _project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self._directions + self._shifts


def perturbation_sets(num_hashes: int, max_sets: int) -> np.ndarray:
    """Return up to ``max_sets`` sets of slot boundaries to cross, as 0/1 rows ordered by expected success.

    Boundaries are ranked by distance from the query, so the two boundaries of a hash function have
    mirrored ranks. A set's cost is the expected sum of its squared distances; lower is better.
    """
    ranks = np.arange(1, num_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (num_hashes + 1) + near_costs)[::-1]]
    )
    sets = [()]
    heap = [(costs[0], (0,))] if num_hashes else []
    while heap and len(sets) < max_sets:
        _, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            sets.append(boundaries)
        if boundaries[-1] + 1 < len(costs):
            for successor in (
                (*boundaries[:-1], boundaries[-1] + 1),
                (*boundaries, boundaries[-1] + 1),
            ):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(np.arange(len(costs)), boundaries) for boundaries in sets], np.int64
    )
