"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.joins import skew_join
from nearsay.session import add_package_to_workers
from nearsay.sources.scratch import materialize, materialize_as_table

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each non-root ``node`` with the root (smallest node) of its component as ``parent``.

    ``edges`` must have two columns of the same type, without nulls. Large-star and small-star steps
    (Kiveris et al. 2014) alternate until all components are stars. The number of iterations is
    logarithmic in the path length. Between iterations, each bounded chunk of edges is contracted locally.

    All joins are sort-merge joins. Both sides grow with the graph, and the size estimates of compressed
    edges are so low that Spark would otherwise collect and broadcast them at every step.
    """
    add_package_to_workers(edges.sparkSession)
    edges = _contract_chunks(edges.toDF("node", "parent"), edges_per_chunk)
    while not _is_star_forest(edges):
        edges = _contract_chunks(
            _small_star(materialize(_large_star(edges))), edges_per_chunk
        )
    return edges


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components of ``src[i]`` and ``dst[i]``, and return each node's root (smallest member)."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = skew_join(edges, min_parents.hint("merge"), ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return (
        skew_join(edges, min_parents.hint("merge"), ["node"])
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _to_star_forest(chunk)
                chunk = []
        if chunk:
            yield _to_star_forest(chunk)

    edges = materialize(edges)
    chunks = edges.coalesce(max(1, math.ceil(edges.count() / edges_per_chunk)))
    return materialize_as_table(chunks.mapInArrow(contract_partition, edges.schema))


def _to_star_forest(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.chunked_array(
        [batch[side] for side in ("node", "parent") for batch in chunk]
    )
    nodes = pc.unique(endpoints).sort()
    roots = merge_roots(
        np.arange(len(nodes)), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(roots[children])}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()
