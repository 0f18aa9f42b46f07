"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

The buckets of each hash table are partitioned into cells of bounded size. Each query is routed to the
cells containing the buckets it probes, and is scored exactly against the items in those buckets. The top
candidates from all tables are then merged and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import pack, unpack
from nearsay.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    configure_session,
)
from nearsay.llm.stable_hashing import StableHasher
from nearsay.operators.ranking import top_k
from nearsay.sources.scratch import materialize

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_MAX_HASHES = 24
_SLOT_RADII = 3
_SCORES_PER_BATCH = 2**21
_VECTORS_PER_BATCH = 1024
# Matrix products may differ from the final scores by rounding error, so keep near ties until rescoring.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """LSH index settings. A query probes ``probes`` buckets in each of ``tables`` hash tables.

    The bucket width and the number of hashes per table are tuned on a sample of at most ``trial_queries``
    queries, whose true neighbours are found by brute force over all rows. Tuning picks the most selective
    buckets that still reach ``recall``. ``cell_rows`` only affects partitioning, never the result.
    """

    tables: int = 12
    probes: int = 64
    recall: float = 0.97
    trial_queries: int = 256
    cell_rows: int = 16_384
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the k nearest items per query as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches an item
    with the same id, and ties go to the smaller id. Rows are dropped if the id or vector is null, if the
    vector is zero or has a null or non-finite component, or if its dimension is not the most common one
    among the items. Duplicate ids keep the greatest vector. The result is empty if either input is empty.
    """
    configure_session(items.sparkSession)
    items = _clean_embeddings(items)
    queries = _clean_embeddings(queries)
    dimensions = items.select(F.mode(F.size("embedding"), True)).first()[0] or 0
    has_valid_dim = F.size("embedding") == dimensions
    # Among identical vectors, only the k + 1 with the smallest ids can appear in any result.
    items = materialize(
        top_k(items.filter(has_valid_dim), ["embedding"], ["vec_id"], k + 1, "n").drop(
            "n"
        )
    )
    queries = materialize(queries.filter(has_valid_dim))
    hasher, _ = fit_hasher(queries, items, dimensions, k, settings)

    num_cells = max(1, math.ceil(items.count() / settings.cell_rows))
    results = []
    while True:
        neighbours = materialize(
            _search(queries, items, hasher, num_cells, 2 * settings.cell_rows, k)
        )
        completed = materialize(
            neighbours.filter(F.col("rank") == k).select("query_id")
        )
        queries = materialize(
            join_with_auto_broadcast(
                queries, completed.toDF("vec_id"), ["vec_id"], "left_anti"
            )
        )
        if not hasher.hashes or queries.isEmpty():
            return reduce(DataFrame.union, [*results, neighbours])
        # Retry the queries that found fewer than k items, using coarser buckets.
        results.append(
            join_with_auto_broadcast(neighbours, completed, ["query_id"], "left_semi")
        )
        hasher = replace(hasher, hashes=hasher.hashes // 4)


def fit_hasher(
    queries: DataFrame,
    items: DataFrame,
    dimensions: int,
    k: int,
    settings: IndexSettings,
) -> tuple[StableHasher, float]:
    """Return the most selective hasher that meets the target recall on sampled queries, and its recall.

    Such a hasher always exists, because with zero hashes all rows share a bucket.
    """
    sample = (
        queries.orderBy(F.xxhash64("vec_id"))
        .limit(settings.trial_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["embedding"], dimensions)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scorer = _CosineScorer(
                ids,
                vectors,
                batch["vec_id"].to_numpy(),
                _to_matrix(batch["embedding"]),
                k,
            )
            rows, scored = scorer.ranked(
                list(scorer.leaders(np.arange(len(ids)), np.arange(len(batch))))
            )
            yield scored.append_column("embedding", batch["embedding"].take(rows))

    schema = f"{_SCORES_SCHEMA}, embedding {items.schema['embedding'].dataType.simpleString()}"
    ground_truth = _best(items.mapInArrow(score_batches, schema), k).toArrow()
    query_vecs = _l2_normalize(
        vectors[np.searchsorted(ids, ground_truth["query_id"].to_numpy())]
    )
    item_vecs = _l2_normalize(_to_matrix(ground_truth["embedding"], dimensions))
    radius = (
        max(np.quantile(np.linalg.norm(query_vecs - item_vecs, axis=1), 0.9), 0.05)
        if len(ground_truth)
        else 1
    )
    for num_hashes in reversed(range(_MAX_HASHES + 1 if len(ground_truth) else 1)):
        shape = (dimensions, settings.tables, num_hashes)
        hasher = StableHasher(
            *shape, _SLOT_RADII * radius, settings.probes, settings.seed
        )
        is_found = (
            hasher.probed_buckets(query_vecs) == hasher.buckets(item_vecs)[..., None]
        ).any(axis=(0, 2))
        if is_found.sum() >= settings.recall * len(ground_truth):
            break
    return hasher, float(is_found.mean()) if len(ground_truth) else 1.0


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    return deduplicate_by_key(
        valid_df.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


def _best(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _search(
    queries: DataFrame,
    items: DataFrame,
    hasher: StableHasher,
    num_cells: int,
    max_rows: int,
    k: int,
) -> DataFrame:
    probes = materialize(_build_probes(queries, hasher, num_cells))
    index, probes = _split_skewed_cells(
        _build_index(items, hasher, num_cells), probes, max_rows
    )
    group_keys = ["table", "cell", "item_part", "query_part"]
    cogrouped = probes.groupBy(*group_keys).cogroup(index.groupBy(*group_keys))
    merged = cogrouped.applyInArrow(
        lambda left, right: _search_cell(left, right, k), _SCORES_SCHEMA
    ).distinct()
    return _best(merged, k).select("query_id", "rank", "vec_id", "score")


def _build_index(items: DataFrame, hasher: StableHasher, num_cells: int) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hasher.buckets(
                _l2_normalize(_to_matrix(batch["embedding"]))
            ).T.reshape(-1)
            yield batch.append_column(
                "buckets", pack(hasher.tables * np.arange(len(batch) + 1), keys)
            )

    hashed_items = materialize(
        items.mapInArrow(add_buckets, f"{items.schema.toDDL()}, buckets array<long>")
    )
    postings = hashed_items.select(
        "vec_id", "embedding", F.posexplode("buckets").alias("table", "bucket")
    )
    return postings.withColumn("cell", F.pmod(F.shiftright("bucket", 24), num_cells))


def _build_probes(
    queries: DataFrame, hasher: StableHasher, num_cells: int
) -> DataFrame:
    """Return one row per query and probed cell, with the ``buckets`` to probe in that cell."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _VECTORS_PER_BATCH):
                batch = input_batch.slice(start, _VECTORS_PER_BATCH)
                for table, keys in enumerate(
                    hasher.probed_buckets(_l2_normalize(_to_matrix(batch["embedding"])))
                ):
                    query_cells = (
                        np.arange(len(batch))[:, None] * num_cells
                        + (keys >> 24) % num_cells
                    ).reshape(-1)
                    order = np.argsort(query_cells, kind="stable")
                    unique_query_cells, starts = np.unique(
                        query_cells[order], return_index=True
                    )
                    probe_cols = {
                        "table": np.full(len(unique_query_cells), table, np.int32),
                        "cell": unique_query_cells % num_cells,
                        "buckets": pack(
                            np.append(starts, keys.size), keys.reshape(-1)[order]
                        ),
                    }
                    query_batch = batch.take(unique_query_cells // num_cells)
                    yield pa.record_batch(
                        {
                            **dict(zip(query_batch.column_names, query_batch.columns)),
                            **probe_cols,
                        }
                    )

    return queries.mapInArrow(
        generate_probes,
        f"{queries.schema.toDDL()}, table int, cell long, buckets array<long>",
    )


def _split_skewed_cells(
    index: DataFrame, probes: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the items and queries of skewed cells, replicating each side across the other side's salts."""
    skewed_cells = materialize(
        index.selectExpr("table", "cell", "true AS is_item")
        .union(probes.selectExpr("table", "cell", "false"))
        .groupBy("table", "cell")
        .agg(
            F.ceil(F.count_if("is_item") / max_rows).alias("item_parts"),
            F.ceil(F.count_if(~F.col("is_item")) / max_rows).alias("query_parts"),
        )
        .filter("item_parts > 1 OR query_parts > 1")
    )

    def num_parts(side: str) -> Column:
        return F.greatest(f"{side}_parts", F.lit(1))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return join_with_auto_broadcast(
            df, skewed_cells, ["table", "cell"], "left"
        ).select(
            *df.columns,
            F.pmod(F.xxhash64("vec_id"), num_parts(side)).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), num_parts(other_side) - 1)).alias(
                f"{other_side}_part"
            ),
        )

    return add_salt(index, "item", "query"), add_salt(probes, "query", "item")


def _search_cell(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    items = items.sort_by("bucket")
    sides = [
        (side["vec_id"].to_numpy(), _to_matrix(side["embedding"]))
        for side in (queries, items)
    ]
    scorer = _CosineScorer(*sides[0], *sides[1], k)
    offsets, probes = unpack(queries["buckets"].combine_chunks())
    order = np.argsort(probes.to_numpy())
    probes, query_rows = (
        probes.to_numpy()[order],
        np.repeat(np.arange(len(queries)), np.diff(offsets))[order],
    )
    buckets, starts, sizes = np.unique(
        items["bucket"].to_numpy(), return_index=True, return_counts=True
    )
    probe_starts, probe_ends = (
        np.searchsorted(probes, buckets, side) for side in ("left", "right")
    )
    candidates = [
        pairs
        for i in np.flatnonzero(probe_starts < probe_ends)
        for pairs in scorer.leaders(
            query_rows[probe_starts[i] : probe_ends[i]], starts[i] + np.arange(sizes[i])
        )
    ]
    return pa.table(scorer.ranked(candidates)[1])


class _CosineScorer:
    """Computes exact cosine similarities between queries and items, both addressed by row index."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        item_ids: np.ndarray,
        items: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._queries = _l2_normalize(queries)
        self._item_ids = item_ids
        self._items = _l2_normalize(items)
        self._k = k

    def leaders(
        self, query_rows: np.ndarray, item_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each query's top k among the given items, plus near ties, as (query rows, item rows, scores)."""
        vectors = self._items[item_rows].T
        batch_size = max(1, _SCORES_PER_BATCH // len(item_rows))
        for start in range(0, len(query_rows), batch_size):
            batch_rows = query_rows[start : start + batch_size]
            scores = self._queries[batch_rows] @ vectors
            scores[self._query_ids[batch_rows, None] == self._item_ids[item_rows]] = (
                -np.inf
            )
            kth = max(0, len(item_rows) - self._k)
            thresholds = (
                np.maximum(np.partition(scores, kth, axis=1)[:, kth, None], -1)
                - _ROUNDING_TOLERANCE
            )
            rows, columns = np.nonzero(scores >= thresholds)
            yield batch_rows[rows], item_rows[columns], scores[rows, columns]

    def ranked(
        self, candidates: list[tuple[np.ndarray, ...]]
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return item row indices and each query's top k, rescored so that scores don't depend on batching."""
        query_rows = np.zeros(0, int)
        item_rows = np.zeros(0, int)
        scores = np.zeros(0)
        if candidates:
            query_rows, item_rows, scores = map(np.concatenate, zip(*candidates))
            best = self._first_k(query_rows, item_rows, scores)
            thresholds = np.full(len(self._queries), np.inf)
            np.minimum.at(thresholds, query_rows[best], scores[best])
            meets_threshold = scores >= thresholds[query_rows] - _ROUNDING_TOLERANCE
            query_rows = query_rows[meets_threshold]
            item_rows = item_rows[meets_threshold]
            scores = np.empty(len(query_rows))
            for start in range(0, len(scores), _VECTORS_PER_BATCH):
                chunk = slice(start, start + _VECTORS_PER_BATCH)
                scores[chunk] = (
                    self._queries[query_rows[chunk]] * self._items[item_rows[chunk]]
                ).sum(axis=1)
        best = self._first_k(query_rows, item_rows, scores)
        columns = [
            self._query_ids[query_rows[best]],
            self._item_ids[item_rows[best]],
            scores[best],
        ]
        return item_rows[best], pa.record_batch(
            columns, ["query_id", "vec_id", "score"]
        )

    def _first_k(
        self, query_rows: np.ndarray, item_rows: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        order = np.lexsort((self._item_ids[item_rows], -scores, query_rows))
        return order[
            np.arange(len(order))
            - np.searchsorted(query_rows[order], query_rows[order])
            < self._k
        ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int = 1) -> np.ndarray:
    """Convert equal-length vectors to rows of a float64 matrix. ``dimensions`` is only used for empty input."""
    if not len(vectors):
        return np.zeros((0, dimensions))
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
