"""Blockwise comparison of word vectors, one bounded-size tile at a time.

The ``heads`` (query vectors) and ``words`` (candidate vectors) are partitioned into blocks, and each
block is serialized once as a single row. A cross join of those rows pairs each head block with a
stripe (a partition of word blocks), so vectors are not reshuffled for each tile. Each task multiplies
the blocks and emits only its results for the whole stripe, so the full score matrix is never
materialized, either as rows or in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.operators.matrices import (
    CHUNK_ROWS,
    Block,
    split_batches,
    pack,
    to_unit_matrix,
)
from nearsay.sources.scratch import materialize

BLOCK_ROWS = 32_768
BLOCKS_PER_STRIPE = 64

# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_IDS_PER_TASK = 2**33

Kernel = Callable[[Block, Iterator[Block]], Iterable[pa.Table]]


def compare_all(
    heads: DataFrame,
    words: DataFrame,
    kernel: Kernel,
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run the kernel blockwise, covering every (head, word) pair exactly once.

    Rows are hash-partitioned by word rather than by vector, so even identical vectors are spread evenly.
    """
    num_blocks = max(1, math.ceil(words.count() / block_rows))
    word_blocks = store_blocks(
        words.withColumn("block", F.pmod(F.xxhash64("word"), num_blocks)), num_blocks
    )
    return compare_blocks(
        heads,
        word_blocks,
        math.ceil(num_blocks / BLOCKS_PER_STRIPE),
        kernel,
        schema,
        block_rows,
    )


def store_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Serialize each ``block`` (an id below ``num_blocks``) as one ``packed`` row in its own partition."""

    def serialize_block(block: pa.Table) -> pa.Table:
        packed = pack(block.drop_columns("block").sort_by("word"))
        return pa.table({"block": block["block"][:1], "packed": [packed]})

    return materialize(
        map_blocks(df, num_blocks, serialize_block, "block int, packed binary")
    )


def map_blocks(
    df: DataFrame, num_blocks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block`` (an id below ``num_blocks``), one task per block."""
    partitioned = df.withColumn("block", F.col("block").cast("int")).repartitionById(
        num_blocks, "block"
    )
    return partitioned.groupBy("block").applyInArrow(func, schema)


def compare_blocks(
    heads: DataFrame,
    word_blocks: DataFrame,
    num_stripes: int,
    kernel: Kernel,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Run the kernel on each head block against each of ``num_stripes`` stripes of stored word blocks."""
    num_blocks = _num_head_blocks(heads, num_stripes, block_rows)
    heads = heads.withColumn(
        "block", F.pmod(F.xxhash64(*heads.drop("vector").columns), num_blocks)
    )
    return compare_stored_blocks(
        store_blocks(heads, num_blocks),
        word_blocks,
        F.lit(True),
        num_stripes,
        kernel,
        schema,
    )


def compare_stored_blocks(
    heads: DataFrame,
    words: DataFrame,
    join_condition: Column,
    num_stripes: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run the kernel on stored block pairs that satisfy ``join_condition`` on ``block`` and ``word_block``.

    Each task handles one head block, which is sent to Python only once, with the first word block.
    """

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (
            value for batch in batches for tile in zip(*batch.columns) for value in tile
        )
        unpacked = (Block.unpack(value.as_py()) for value in values if value.is_valid)
        if (head_block := next(unpacked, None)) is not None:
            for result in kernel(head_block, unpacked):
                yield from result.to_batches()

    striped = words.selectExpr("block AS word_block", "packed AS words").coalesce(
        num_stripes
    )
    tiles = striped.crossJoin(heads.hint("shuffle_replicate_nl")).filter(join_condition)
    is_first = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    return tiles.select(
        F.when(is_first, F.col("packed")).alias("heads"), "words"
    ).mapInArrow(run_kernel, schema)


def _num_head_blocks(heads: DataFrame, num_stripes: int, block_rows: int) -> int:
    """Choose a head block count that bounds the block size and balances the load across cores."""
    count = heads.count()
    parallelism = math.ceil(
        heads.sparkSession.sparkContext.defaultParallelism / num_stripes
    )
    min_blocks = max(1, math.ceil(count / block_rows))
    return max(
        min_blocks,
        min(
            math.ceil(min_blocks / parallelism) * parallelism,
            math.ceil(count / CHUNK_ROWS),
        ),
    )


def sum_over_vectors(
    vectors: DataFrame, func: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to each batch of unit vectors and sum the results. Only the sum is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in split_batches(batches):
            total += func(to_unit_matrix(batch["vector"]))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"entry": indices, "value": total.flat[indices]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "entry bigint, value double"
    )
    indices, values = (
        partial_sums.groupBy("entry").agg(F.sum("value")).toArrow().columns
    )
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total
