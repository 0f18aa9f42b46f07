"""Arrow and NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some tens of times the size of their texts, so a batch is handled in slices.
SLICE_BYTES = 2 * 1024**2


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of whole texts of about ``SLICE_BYTES``, each with its place. Null becomes empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end].fill_null("").cast(pa.string())
    # A worker outlives its tasks, and would keep the most memory that any of them has needed.
    pa.default_memory_pool().release_unused()


def document_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The ``doc_id`` and ``text`` of all batches, in slices."""
    for batch in batches:
        for place, texts in text_slices(batch["text"]):
            yield batch["doc_id"][place].cast(pa.int64()), texts


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's words start, and all the words, as parted by ASCII white space."""
    offsets, words = unpack(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return offsets, words
    return lengths_to_offsets(is_word)[offsets], words.filter(is_word)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some lists starts when they lie end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_ids(rows: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return pack(offsets, np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]))


def unpack(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def pack_bytes(offsets: np.ndarray, data: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Strings or binary values that share the memory of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string starts, and the code points of all of them."""
    joined = pc.binary_join(pack(np.array([0, len(strings)]), strings), "")[0].as_py()
    return lengths_to_offsets(pc.utf8_length(strings).to_numpy()), np.frombuffer(
        joined.encode("utf-32-le"), "<i4"
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers. The constants are those of SplitMix64."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
