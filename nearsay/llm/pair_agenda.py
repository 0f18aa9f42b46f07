"""Apply byte-pair encoding (BPE) merges in descending score order.

Each word starts as a sequence of characters. A priority queue holds the adjacent symbol pairs that
form a vocabulary piece. The highest-scoring pair is merged, leftmost first on ties, and the two new
adjacent pairs are enqueued. This repeats until the queue is empty.

A symbol is a code point, or ``FIRST_PIECE_ID`` plus the id of a multi-character piece.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from nearsay.llm.batches import concat_ranges

FIRST_PIECE_ID = 0x110000
REMOVED_SYMBOL = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Word length buckets for vectorized merging. Longer words are merged individually using a heap.
_WIDTHS = (8, 12, 16, 24, 64)


class BpeMerger:
    def __init__(self, pieces: Mapping[str, tuple[int, float]]) -> None:
        """Build the merge table from ``pieces``, which maps each piece to its id and score."""
        symbols = {
            piece: FIRST_PIECE_ID + piece_id for piece, (piece_id, _) in pieces.items()
        }
        symbols |= {
            character: ord(character) for piece in pieces for character in piece
        }
        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        self._merges = {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: (ranks[score], symbols[piece])
            for piece, (_, score) in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        pairs = sorted(self._merges)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks, self._results = np.array(
            [*map(self._merges.get, pairs), (_NO_MERGE_RANK, REMOVED_SYMBOL)], np.int32
        ).T

    def merge(self, offsets: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Merge a batch of words and return the symbol starting at each character, or ``REMOVED_SYMBOL``."""
        symbols = characters.astype(np.int64)
        lengths = np.diff(offsets)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            word_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            positions = concat_ranges(offsets[word_indices], lengths[word_indices])
            columns = np.arange(width + 2)
            is_filled = (columns > 0) & (columns <= lengths[word_indices, None])
            padded = np.full(is_filled.shape, REMOVED_SYMBOL)
            padded[is_filled] = symbols[positions]
            self._merge_side_by_side(padded)
            symbols[positions] = padded[is_filled]
        for word_index in np.flatnonzero(lengths > _WIDTHS[-1]):
            word_slice = slice(offsets[word_index], offsets[word_index + 1])
            symbols[word_slice] = self._merge_by_heap(symbols[word_slice].tolist())
        return symbols

    def _merge_side_by_side(self, padded: np.ndarray) -> None:
        """Merge in place, applying every word's best merge at each step. Each row is a word padded on both sides."""
        symbols = padded.reshape(-1)
        width = padded.shape[1]
        prev_pos = np.arange(padded.size) - 1
        next_pos = np.arange(padded.size) + 1
        ranks = np.full(padded.size, _NO_MERGE_RANK, np.int32)
        merged_symbols = np.empty(padded.size, np.int32)

        def enqueue_pairs(left: np.ndarray) -> None:
            pairs = symbols[left] << 32 | symbols[next_pos[left]]
            merge_indices = np.searchsorted(self._pairs, pairs)
            ranks[left] = np.where(
                self._pairs[merge_indices] == pairs,
                self._ranks[merge_indices],
                _NO_MERGE_RANK,
            )
            merged_symbols[left] = self._results[merge_indices]

        enqueue_pairs(np.flatnonzero(symbols != REMOVED_SYMBOL))
        active_rows = np.arange(len(padded))
        while len(active_rows):
            left = active_rows * width + ranks.reshape(padded.shape)[
                active_rows
            ].argmin(axis=1)
            has_pair = ranks[left] != _NO_MERGE_RANK
            active_rows, left = active_rows[has_pair], left[has_pair]
            right = next_pos[left]
            symbols[left], symbols[right], ranks[right] = (
                merged_symbols[left],
                REMOVED_SYMBOL,
                _NO_MERGE_RANK,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            enqueue_pairs(np.concatenate([prev_pos[left], left]))

    def _merge_by_heap(self, characters: list[int]) -> list[int]:
        symbols = [REMOVED_SYMBOL, *characters, REMOVED_SYMBOL]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def get_pair_key(left: int) -> int:
            return symbols[left] << 32 | symbols[next_pos[left]]

        def enqueue_pair(left: int) -> None:
            if merge := self._merges.get(get_pair_key(left)):
                heapq.heappush(heap, (merge[0], left, get_pair_key(left), merge[1]))

        for left in range(1, len(characters)):
            enqueue_pair(left)
        while heap:
            _, left, pair, merged_symbol = heapq.heappop(heap)
            if get_pair_key(left) == pair:
                right = next_pos[left]
                symbols[left], symbols[right] = merged_symbol, REMOVED_SYMBOL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_pair(prev_pos[left])
                enqueue_pair(left)
        return symbols[1:-1]
