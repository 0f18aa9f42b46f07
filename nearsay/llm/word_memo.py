"""Cache token ids per word, so that the tokenizer only runs on cache misses."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearsay.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)

# A full cache takes about 60 MB, including the slot table.
MAX_CACHED_WORDS = 1_000_000

_CACHE_SLOTS = 2**22


class WordCache:
    """A direct-mapped cache of token ids with vectorized lookups.

    A word's hash selects the slot that points to its entry. The cached word is also compared, so a
    hash collision costs time but never returns the wrong ids.
    """

    def __init__(
        self,
        encode_new: Callable[[pa.Array], pa.ListArray],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._encode_new = encode_new
        self._capacity = capacity
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([""])
        self._offsets = np.zeros(2, np.int32)
        self._ids = np.zeros(0, np.int32)

    def encode(self, word_offsets: np.ndarray, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``word_offsets`` marks the text boundaries in ``words``."""
        encoded = words.dictionary_encode()
        entries = self._entries(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - starts).take(indices)
        return pack(
            lengths_to_offsets(lengths)[word_offsets],
            self._ids.take(concat_ranges(starts.take(indices), lengths)),
        )

    def make_room(self) -> None:
        """If over capacity, evict down to half capacity, keeping the oldest entries (the frequent words)."""
        if len(self._words) > self._capacity:
            num_retained = self._capacity // 2 + 1
            self._slots[self._slots >= num_retained] = 0
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        slots = (hash_strings(unique_words) & np.uint64(_CACHE_SLOTS - 1)).astype(
            np.int64
        )
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), unique_words).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_words = unique_words.filter(is_miss)
            offsets, ids = unpack(self._encode_new(new_words))
            entries[is_miss] = self._slots[slots[is_miss]] = len(
                self._words
            ) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]], dtype=np.int32
            )
            self._ids = np.concatenate([self._ids, ids.to_numpy()])
        return entries
