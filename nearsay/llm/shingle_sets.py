"""The shingle sets of a slice of texts: making, sketching and comparing them inside a task."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearsay.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)
from nearsay.operators.components import merge_roots

_EMPTY_BIN = np.iinfo(np.uint64).max
# A shingle in more sets than this is counted by matrix products, a rarer one pair by pair.
_SMALL_SET_COUNT = 16
_COLUMNS_PER_PRODUCT = 2048
_ROWS_PER_STEP = 256


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of several texts, end to end."""

    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Lowercase A-Z and part words at ASCII white space. Too few words for a shingle count as one."""
    word_offsets, words = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    counts = np.diff(word_offsets)
    # Blanks after each text keep shingles from reaching into the next.
    starts = lengths_to_offsets(counts + shingle_words)
    spaced = np.zeros(starts[-1] + shingle_words, np.uint64)
    spaced[concat_ranges(starts[:-1], counts)] = hash_strings(coded.dictionary)[
        coded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = splitmix64(hashes ^ spaced[shift : shift + len(hashes)])

    counts = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    offsets = lengths_to_offsets(counts)
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(lengths_to_offsets(is_first)[offsets], hashes[is_first[:-1]])


def similarity_sketches(sets: ShingleSets, bins: int) -> np.ndarray:
    """Fast similarity sketches (Dahlgaard, Knudsen and Thorup 2017), one row per set.

    In each round every element draws a bin and a value, and a bin keeps the least value of the first
    round that reaches it. A set is done once its bins are full, which takes a large set one round.
    After ``bins`` rounds, each further round sends all elements to one bin, so that every bin of a
    set that isn't empty does fill. Two sketches agree in a bin with the probability of their sets'
    Jaccard similarity, and the number of such bins obeys Chernoff bounds.
    """
    sizes = sets.sizes
    sketches = np.full((len(sizes), bins), _EMPTY_BIN)
    unfilled = np.flatnonzero(sizes)
    for turn in range(2 * bins):
        if not len(unfilled):
            break
        drawn = splitmix64(
            sets.hashes[concat_ranges(sets.offsets[unfilled], sizes[unfilled])], turn
        )
        chosen = (
            ((drawn >> 40) * bins >> 24).view(np.int64) if turn < bins else turn - bins
        )
        cells = np.repeat(unfilled * bins, sizes[unfilled]) + chosen
        np.minimum.at(sketches.reshape(-1), cells, drawn & (2**40 - 1) | turn << 40)
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each of ``bands`` equal parts of each sketch."""
    keys = np.arange(bands, dtype=np.uint64)
    for values in np.split(sketches, sketches.shape[1] // bands, axis=1):
        keys = splitmix64(splitmix64(keys) ^ values)
    return keys.view(np.int64)


def rare_prefixes(
    sets: ShingleSets, percent: int, common: np.ndarray, counts: np.ndarray
) -> ShingleSets:
    """Enough of each set's rarest shingles that two sets which share ``percent`` have one in common.

    Such sets share at least that much of either. So in any one order of all shingles, the first that they
    share can't be too far down in either. Here the ``common`` ones, sorted by hash, come last by their
    ``counts``.
    """
    sizes = sets.sizes
    places = np.searchsorted(common, sets.hashes)
    frequency = np.append(counts, 0)[places] * (
        np.append(common, np.uint64(0))[places] == sets.hashes
    )
    rarest_first = np.lexsort((frequency, np.repeat(np.arange(len(sizes)), sizes)))
    lengths = np.minimum(sizes, sizes * (100 - percent) // 100 + 1)
    return ShingleSets(
        lengths_to_offsets(lengths),
        sets.hashes[rarest_first[concat_ranges(sets.offsets[:-1], lengths)]],
    )


def merge_similar_labels(
    sets: ShingleSets, labels: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the full sets, and join the labels of those that share ``percent`` of their union.

    Returns each label that was joined with a smaller one, and the least label of its group.
    """
    names, groups = np.unique(labels, return_inverse=True)
    root = np.arange(len(names))
    sizes = sets.sizes
    shared = _intersection_sizes(sets)
    for first in range(0, len(sizes), _ROWS_PER_STEP):
        rows = slice(first, first + _ROWS_PER_STEP)
        common = shared[rows].astype(np.int64)
        one, other = np.nonzero(
            100 * common >= percent * (sizes[rows, None] + sizes - common)
        )
        root = merge_roots(root, groups[rows][one], groups[other])
    is_joined = root != np.arange(len(names))
    return names[is_joined], names[root[is_joined]]


def _intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """The sizes of the intersections: exact above the diagonal, and never too great below it."""
    count = len(sets.sizes)
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    owners = np.repeat(np.arange(count, dtype=np.int32), sets.sizes)[order]
    columns = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]), dtype=np.int32)
    holders = np.bincount(columns)
    shared = np.zeros((count, count), np.int32)

    places = np.flatnonzero(((holders > 1) & (holders <= _SMALL_SET_COUNT))[columns])
    ends = np.cumsum(holders)
    for distance in range(1, min(count, _SMALL_SET_COUNT)):
        places = places[places + distance < ends[columns[places]]]
        one = owners[places]
        other = owners[places + distance]
        np.add.at(
            shared.reshape(-1),
            np.minimum(one, other) * count + np.maximum(one, other),
            np.int32(1),
        )

    is_common = holders > _SMALL_SET_COUNT
    places = np.flatnonzero(is_common[columns])
    columns = (np.cumsum(is_common) - 1)[columns[places]]
    owners = owners[places]
    for first in range(0, is_common.sum(), _COLUMNS_PER_PRODUCT):
        part = slice(*np.searchsorted(columns, [first, first + _COLUMNS_PER_PRODUCT]))
        holds = np.zeros((count, columns[part][-1] - first + 1), np.float32)
        holds[owners[part], columns[part] - first] = 1
        shared += (holds @ holds.T).astype(np.int32)
    return shared
