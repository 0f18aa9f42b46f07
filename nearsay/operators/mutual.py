"""k-nearest-neighbour self-join of a word model, scoring each pair once for both directions.

The model's blocks are arranged in a ring. Each block is compared with itself, then with the half of the
ring ahead of it. A task emits candidates for its own words, and also for the other block's words when
they beat the current k-th neighbour. Spark then groups the candidates by block.

The ring is processed in sweeps of increasing length, with candidates merged between sweeps. Blocks are
hash partitions of the model, so each word receives about ``2 * k`` candidates per sweep on average,
regardless of the model's size and distribution.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.blocks import (
    BLOCKS_PER_STRIPE,
    compare_stored_blocks,
    map_blocks,
)
from nearsay.operators.matrices import (
    SCORED_PAIRS_SCHEMA,
    Block,
    Tile,
    select_top_k_pairs,
    resolve_head_words,
    pack,
    unpack,
)
from nearsay.sources.scratch import materialize

# Pickle this module by value with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CANDIDATES_SCHEMA = "block int, pairs binary"
_TOP_K_STATE_SCHEMA = f"{_CANDIDATES_SCHEMA}, packed binary"


def choose_block_count(words: DataFrame, min_blocks: int) -> int:
    """Round ``min_blocks`` up to a multiple of the core count to balance load, at most quadrupling it."""
    cores = words.sparkSession.sparkContext.defaultParallelism
    return min(math.ceil(min_blocks / cores) * cores, 4 * min_blocks)


def knn_self_join(words: DataFrame, k: int, num_blocks: int) -> DataFrame:
    """Return each ``word``'s ``k`` nearest other words by ``vector``, as ``synonym`` and ``score``."""

    def init_state(table: pa.Table) -> pa.Table:
        block = Block.unpack(pack(table.sort_by("word")))
        return _update_top_k_state(
            block.rows, [Tile(block, block).best(k, block.floors())], k
        )

    def merge_state(group: pa.Table) -> pa.Table:
        return _update_top_k_state(*_unpack_block(group), k)

    def finalize_state(group: pa.Table) -> pa.Table:
        rows, candidates = _unpack_block(group)
        return resolve_head_words(
            rows, select_top_k_pairs(candidates, k, np.full(len(rows), -1.0))
        )

    df = words.withColumn("block", F.pmod(F.xxhash64("word"), num_blocks))
    state_fn = init_state
    for offsets in _plan_sweeps(num_blocks):
        state = materialize(map_blocks(df, num_blocks, state_fn, _TOP_K_STATE_SCHEMA))
        # Every task scans the ring, so materialize it without the pairs.
        sweep_candidates = _run_sweep(
            materialize(state.drop("pairs")), num_blocks, offsets, k
        )
        df = sweep_candidates.unionByName(state, allowMissingColumns=True)
        state_fn = merge_state
    return map_blocks(df, num_blocks, finalize_state, SCORED_PAIRS_SCHEMA)


def _plan_sweeps(num_blocks: int) -> Iterator[range]:
    """Yield each sweep's ring offsets. A sweep spans twice as many blocks as each has been compared with."""
    start, end = 1, num_blocks // 2 + 1
    while (next_start := start + 2 * (2 * start - 1)) < end:
        yield range(start, next_start)
        start = next_start
    yield range(start, end)


def _run_sweep(ring: DataFrame, num_blocks: int, offsets: range, k: int) -> DataFrame:
    """Find candidates between blocks at these ring offsets. For opposite blocks, the lower id is the head."""
    offset = F.pmod(F.col("word_block") - F.col("block"), num_blocks)
    is_canonical_pair = (2 * offset < num_blocks) | (
        F.col("block") < F.col("word_block")
    )
    join_condition = offset.between(offsets.start, offsets.stop - 1) & is_canonical_pair
    num_stripes = 1 + len(offsets) // BLOCKS_PER_STRIPE
    return compare_stored_blocks(
        ring,
        ring,
        join_condition,
        num_stripes,
        partial(_find_candidates, k=k),
        _CANDIDATES_SCHEMA,
    )


def _find_candidates(
    heads: Block, stripe: Iterator[Block], k: int
) -> Iterator[pa.Table]:
    """Yield one row of packed candidates per block in the stripe, then one for the head block."""
    thresholds, candidates = heads.floors(), []
    for words in stripe:
        forward, reverse = Tile(
            heads, words, word_floors=words.floors()
        ).best_both_ways(k, thresholds)
        yield _pack_block_pairs(words.rows, _drop_losing_ties(words.rows, reverse))
        candidates.append(forward)
        if sum(map(len, candidates)) > 2 * k * len(heads):
            candidates = [select_top_k_pairs(candidates, k, thresholds)]
    yield _pack_block_pairs(heads.rows, select_top_k_pairs(candidates, k, thresholds))


def _drop_losing_ties(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Drop candidates that tie with a word's k-th neighbour but sort after it.

    Duplicate vectors would otherwise emit such ties from every block.
    """
    thresholds, kth_synonyms = (
        rows.select(["floor", "rival"]).take(pairs["head"]).columns
    )
    loses_tie = pc.and_(
        pc.equal(pairs["score"], thresholds), pc.greater(pairs["synonym"], kth_synonyms)
    )
    return pairs.filter(pc.invert(loses_tie.fill_null(False)))


def _update_top_k_state(rows: pa.Table, candidates: list[pa.Table], k: int) -> pa.Table:
    """Pack a block's top-k pairs and its words with their k-th neighbour (``rival``) and score (``floor``)."""
    thresholds = np.full(len(rows), -1.0)
    pairs = select_top_k_pairs(candidates, k, thresholds)
    counts = np.bincount(pairs["head"].to_numpy(), minlength=len(rows))
    kth_synonyms = pairs["synonym"].take(pa.array(counts.cumsum() - 1, mask=counts < k))
    rows = rows.select(["word", "vector", "block"]).append_column("floor", [thresholds])
    return _pack_block_pairs(rows, pairs).append_column(
        "packed", [[pack(rows.append_column("rival", kth_synonyms))]]
    )


def _pack_block_pairs(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    return pa.table({"block": rows["block"][:1], "pairs": [pack(pairs)]})


def _unpack_block(group: pa.Table) -> tuple[pa.Table, list[pa.Table]]:
    """Deserialize a block's words, along with its current top-k pairs and new candidates."""
    (packed,) = group["packed"].drop_null()
    return unpack(packed.as_py()), [unpack(pairs.as_py()) for pairs in group["pairs"]]
