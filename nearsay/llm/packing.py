"""Pack documents into training sequences with best-fit bin packing, splitting only overlong documents.

Best-fit decreasing assigns each piece (document chunk), longest first, to the smallest gap (remaining
sequence capacity) that fits it. This implementation assigns all pieces in parallel, iteratively:

1. Open new sequences, using a lower bound on the number that the pending pieces need.
2. Range-partition and sort gaps and pieces together by descending size. A piece's best fit is then the
   nearest preceding unmatched gap.
3. Compute a running depth that each gap increments and each piece decrements. As in bracket matching, a
   gap pairs with the next piece at the same depth, so pieces competing for a gap are assigned by rank.
4. Subtract the assigned lengths from the gaps, and repeat with the unmatched pieces.

Only counts per size and per range are collected to the driver, so piece lengths may be arbitrarily skewed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.llm.batches import (
    document_slices,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
)
from nearsay.llm.corpus import join_with_auto_broadcast
from nearsay.llm.expressions import array_literal, unwrap_row
from nearsay.llm.tokens import broadcast_tokenizer, text_encoder
from nearsay.operators.ranking import number_rows
from nearsay.sources.scratch import materialize, materialize_as_table

SEQUENCE_TOKENS = 2048

# A piece counts as long if at most this many pieces of its length fit in a sequence.
_LONG_PIECES_PER_SEQUENCE = 3


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, the ``start`` offset in the document, the
    ``length`` and the token ``ids`` as little-endian uint32. A null or empty text yields only ``end_id``.
    Every input row produces pieces, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in document_slices(batches):
            offsets, ids = text_encoder(tokenizer_broadcast.value).encode(texts, end_id)
            counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            piece_indices = concat_ranges(0, counts)
            lengths = np.minimum(
                np.diff(offsets)[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": pack_bytes(
                        4 * lengths_to_offsets(lengths), ids.astype("<u4"), pa.binary()
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(chunk_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    All rows and other columns are preserved, and duplicate rows are placed separately. Placement among
    equal-length pieces is unspecified. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    Existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    indexed = materialize_as_table(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
        )
    )
    valid_pieces = indexed.filter(F.col("row.length").between(1, capacity))
    entries = valid_pieces.selectExpr(
        "id", "int(row.length) AS size", "false AS is_gap"
    )
    placements = spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")
    num_sequences = 0
    while (counts := _counts_by_size(entries, capacity))[0].any():
        piece_counts, gap_counts = counts
        num_new = _min_sequences_needed(piece_counts, gap_counts)
        entries = entries.union(
            spark.range(num_sequences, num_sequences + num_new).select(
                "id", F.lit(capacity), F.lit(True)
            )
        )
        gap_counts[capacity] += num_new
        num_sequences += num_new
        step_result = materialize(
            _assign_offsets(
                _match_pieces_to_gaps(entries, piece_counts, gap_counts), capacity
            )
        )
        placements = placements.union(
            step_result.filter("offset IS NOT NULL").select(*placements.columns)
        )
        entries = step_result.filter("sequence_id IS NULL OR room > 0").selectExpr(
            "coalesce(sequence_id, id) AS id",
            "coalesce(room, size) AS size",
            "room IS NOT NULL AS is_gap",
        )
    placements = materialize(placements.hint("rebalance"))
    return unwrap_row(
        join_with_auto_broadcast(indexed, placements, ["id"], "left"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token ``ids`` and collect the ``doc_ids`` and ``lengths`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _counts_by_size(entries: DataFrame, capacity: int) -> np.ndarray:
    """Count pending pieces (row 0) and gaps (row 1) by size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in entries.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For any length, the pieces at least that long need both enough slots and enough total capacity.
    Long pieces are the hardest to combine. While any remain, sequences are opened only for the longest
    size class, so that shorter pieces fill the resulting gaps.
    """
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    lengths = np.flatnonzero(piece_counts)
    bounds = [0]
    min_per_sequence = capacity // lengths[-1]
    if min_per_sequence <= _LONG_PIECES_PER_SEQUENCE:
        lengths = lengths[capacity // lengths == min_per_sequence]
    else:
        bounds.append(
            np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max() / capacity
        )
    for length in lengths:
        bounds.append(
            (piece_counts[length:].sum() - gap_counts @ (sizes // length))
            / (capacity // length)
        )
    return math.ceil(max(bounds))


def _match_pieces_to_gaps(
    entries: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Add a ``sequence_id`` to each gap and each matched piece.

    A gap that fits the longest piece several times is exploded into that many slots, so a corpus of
    short documents needs no more iterations than a corpus of long ones.
    """
    size = F.col("size")
    is_gap = F.col("is_gap")
    position = F.col("place")
    min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    slot_counts = gap_counts * np.maximum(np.arange(len(gap_counts)) // max_length, 1)
    copies = F.array_repeat(size, F.greatest((size / max_length).cast("int"), F.lit(1)))
    candidates = entries.filter(size >= min_length).withColumn(
        "size", F.explode(copies)
    )
    ranked = number_rows(candidates, [size.desc(), is_gap.desc(), "id"], "place")

    # Each preceding entry is a slot or a piece, so the position and one of the two counts determine the depth.
    slots_before = array_literal(
        np.cumsum(slot_counts[::-1])[::-1].tolist(), "array<long>"
    )[size]
    pieces_before = array_literal(
        (np.cumsum(piece_counts[::-1])[::-1] - piece_counts).tolist(), "array<long>"
    )[size]
    depth = F.when(is_gap, position + 1 - 2 * pieces_before).otherwise(
        2 * slots_before - position
    )
    nearest_gap = F.lag("id").over(Window.partitionBy("depth").orderBy("place"))
    sequence_id = F.when(is_gap, F.col("id")).otherwise(nearest_gap)
    return ranked.withColumn("depth", depth).select(
        *entries.columns, sequence_id.alias("sequence_id")
    )


def _assign_offsets(matched: DataFrame, capacity: int) -> DataFrame:
    """Add each placed piece's ``offset``, and the remaining capacity (``room``) on each sequence's last row."""
    size = F.col("size")
    is_gap = F.col("is_gap")
    is_placed = F.col("sequence_id").isNotNull()
    sequence_window = Window.partitionBy("sequence_id", "waiting_id").orderBy(
        is_gap.desc(), size.desc(), "id"
    )
    running_window = sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining = F.first(size).over(running_window) - F.sum(
        F.when(is_gap, 0).otherwise(size)
    ).over(running_window)
    return matched.withColumn("waiting_id", F.when(~is_placed, F.col("id"))).select(
        *matched.columns,
        F.when(is_placed & ~is_gap, capacity - remaining - size).alias("offset"),
        F.when(
            is_placed & F.lead(size).over(sequence_window).isNull(),
            remaining.cast("int"),
        ).alias("room"),
    )
