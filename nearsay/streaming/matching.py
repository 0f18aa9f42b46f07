"""Prefilter the stored registry to the queries that a batch of posts could match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.index import build_postings
from nearsay.operators.joins import filter_by_keys
from nearsay.sources.scratch import materialize
from nearsay.sources.store import Table

# Up to this size, matching against the full registry is cheaper than prefiltering it.
SMALL_REGISTRY_BYTES = 1024**2


def read_candidate_queries(
    posts: DataFrame, registry: Table, pattern: str
) -> DataFrame:
    """Return current queries, including at least all those with a term among the posts' tokens.

    The registry is filtered at scan time, so irrelevant queries are neither merged nor shuffled. With no
    derived table to maintain, a registration has no extra cost and takes effect immediately.
    """
    if registry.size() <= SMALL_REGISTRY_BYTES:
        return registry.read()

    def filter_candidates(versions: DataFrame) -> DataFrame:
        terms = versions.select("query_id", F.explode("terms").alias("term"))
        return filter_by_keys(
            versions,
            filter_by_keys(terms, build_postings(posts, pattern), ["term"]),
            ["query_id"],
        )

    return materialize(registry.read(filter_candidates))
