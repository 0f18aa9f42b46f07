"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

Pairs are never materialized, since one group may contain a third of the corpus. Instead:

1. Documents with identical shingle sets are deduplicated.
2. Sketches are split into bands, and documents with a matching band share a bucket.
3. Each document is compared with others from its buckets in two tiles of bounded size. A tile compares
   full shingle sets and emits only the groups it merged. This links nearly everything in linear time.
4. Buckets that still span several groups are resolved exactly: documents outside a bucket's largest
   group are compared with all the others, again in tiles. Oversized buckets, such as those caused by
   shared boilerplate, are first split by prefix filtering, which introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import document_slices, pack
from nearsay.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    configure_session,
)
from nearsay.llm.shingle_sets import (
    band_keys,
    merge_similar_labels,
    rare_prefixes,
    shingle_sets,
    similarity_sketches,
)
from nearsay.operators.components import connected_components
from nearsay.operators.joins import skew_join
from nearsay.operators.ranking import earliest_per_key
from nearsay.sources.scratch import materialize_as_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two documents match if their shingle sets' Jaccard similarity reaches ``percent``.

    The band length is the largest for which a pair exactly at the threshold shares no band with
    probability at most ``miss``. ``crowded_bucket`` and ``block_shingles`` affect only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    miss: float = 1e-5
    crowded_bucket: int = 64
    block_shingles: int = 400_000

    @property
    def band_length(self) -> int:
        lengths = (
            n
            for n in range(1, 17)
            if (1 - (self.percent / 100) ** n) ** self.bands <= self.miss
        )
        return max(lengths, default=1)


# Even a short document counts as this many shingles in a block, which bounds the pairs per tile.
_MIN_WEIGHT = 400
# Caps the broadcast list of the most frequent shingles in oversized buckets at 4 MB. Unlisted
# shingles are treated as rare, which adds comparisons but never loses a match.
_COMMON_SHINGLES = 250_000


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    ``kept`` flags the document with that ID. Texts are compared in full, without truncation. A null or
    blank text has no shingles and matches nothing. For duplicate IDs, the row with the greatest text
    is used; rows with a null ID are dropped. Other columns are ignored, and empty input gives
    empty output.
    """
    configure_session(documents.sparkSession)
    documents = deduplicate_by_key(documents.select("doc_id", "text"))
    sketches = materialize_as_table(_compute_sketches(documents, config))
    non_empty = sketches.filter("n_shingles > 0")
    members = materialize_as_table(
        _find_candidate_buckets(earliest_per_key(non_empty, ["set_key"], ["doc_id"]))
    )
    components = _find_bucket_components(documents, members, config)

    representatives = _assign_groups(
        non_empty.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), components
    )
    grouped = skew_join(
        sketches.drop("buckets"), representatives.drop("doc_id"), ["set_key"], "left"
    )
    component_id = F.coalesce("group", "doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per near-duplicate group. Rows with a null ID are all kept."""
    deduplicated = deduplicate_by_key(documents)
    duplicate_ids = (
        near_duplicate_groups(deduplicated, config).filter("NOT kept").select("doc_id")
    )
    retained = join_with_auto_broadcast(
        deduplicated, materialize_as_table(duplicate_ids), ["doc_id"], "left_anti"
    )
    return documents.filter(F.col("doc_id").isNull()).unionByName(retained)


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in document_slices(batches):
            sets = shingle_sets(texts, config.shingle_words)
            keys = band_keys(
                similarity_sketches(sets, config.bands * config.band_length),
                config.bands,
            )
            digests = list(
                map(xxhash.xxh3_128_digest, np.split(sets.hashes, sets.offsets[1:-1]))
            )
            buckets = pack(config.bands * np.arange(len(keys) + 1), keys.reshape(-1))
            columns = {
                "doc_id": doc_ids,
                "n_shingles": sets.sizes,
                "set_key": digests,
                "buckets": buckets,
            }
            yield pa.record_batch(columns)

    return documents.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, set_key binary, buckets array<long>",
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with the bucket's ``size`` and smallest ID (``least``)."""
    members = sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("least")
    )
    return skew_join(members, buckets.filter("size > 1"), ["bucket"])


def _find_bucket_components(
    documents: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute connected components over all matches between documents that share a bucket."""
    candidates = materialize_as_table(
        members.groupBy("doc_id", "n_shingles").agg(
            F.array(F.min("least"), F.max_by("least", F.struct("size", "least"))).alias(
                "leaders"
            )
        )
    )
    texts = materialize_as_table(
        join_with_auto_broadcast(
            documents, candidates.select("doc_id"), ["doc_id"], "left_semi"
        )
    )
    components = connected_components(
        _compare_tiles(texts, _build_initial_tiles(candidates, config), config)
    )

    unresolved = materialize_as_table(
        _filter_multi_group_buckets(_assign_groups(members, components))
    )
    if unresolved.isEmpty():
        return components
    columns = ["doc_id", "n_shingles", "group"]
    is_oversized = F.col("size") > config.crowded_bucket
    assignments = unresolved.filter(~is_oversized).select("leader", *columns)
    if not unresolved.filter(is_oversized).isEmpty():
        oversized_bucket_docs = materialize_as_table(
            unresolved.filter(is_oversized).select(*columns).distinct()
        )
        prefixes = _prefix_buckets(texts, oversized_bucket_docs, config)
        assignments = assignments.union(
            _filter_multi_group_buckets(prefixes).select("leader", *columns)
        )
    tiles = _build_remaining_tiles(materialize_as_table(assignments.distinct()), config)
    return connected_components(components.union(_compare_tiles(texts, tiles, config)))


def _build_initial_tiles(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each document to a tile under each of its two leaders. Tiles overlap, so their groups connect."""
    assignments = candidates.select(
        "doc_id", "n_shingles", F.posexplode("leaders").alias("choice", "leader")
    )
    block_counts = assignments.groupBy("leader").agg(
        _blocks(F.lit(True), config).alias("blocks")
    )
    tile = F.pmod(F.xxhash64("doc_id", "choice"), F.col("blocks"))
    joined = skew_join(assignments, block_counts, ["leader"])
    return joined.select(
        "doc_id", F.col("doc_id").alias("group"), "leader", tile.alias("tile")
    ).distinct()


def _build_remaining_tiles(
    assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each block of documents outside the leader group with every other block under that leader."""
    is_outside = F.col("group") != F.col("leader")
    block_counts = assignments.groupBy("leader").agg(
        _blocks(is_outside, config).alias("outer"),
        _blocks(~is_outside, config).alias("inner"),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    doc_hash = F.xxhash64("doc_id")
    own_block = F.when(is_outside, F.pmod(doc_hash, num_outer)).otherwise(
        num_outer + F.pmod(doc_hash, num_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1
    )
    # Self-pairs can be skipped: each side has at least one block, and a tile also compares within its blocks.
    paired = skew_join(assignments, block_counts, ["leader"]).select(
        "*",
        own_block.alias("own"),
        F.explode(F.array_remove(partner_blocks, own_block)).alias("partner"),
    )
    tile = F.least("own", "partner") * (num_outer + num_inner) + F.greatest(
        "own", "partner"
    )
    return paired.select("doc_id", "group", "leader", tile.alias("tile"))


def _blocks(condition: Column, config: SimilarityConfig) -> Column:
    weight = F.least(
        F.greatest("n_shingles", F.lit(_MIN_WEIGHT)), F.lit(config.block_shingles)
    )
    return F.ceil(F.sum(F.when(condition, weight)) / config.block_shingles)


def _compare_tiles(
    texts: DataFrame, tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
        nodes, parents = merge_similar_labels(
            sets, tile["group"].to_numpy(), config.percent
        )
        return pa.table({"node": nodes, "parent": parents})

    tile_texts = join_with_auto_broadcast(
        texts, materialize_as_table(tiles), ["doc_id"]
    )
    return tile_texts.groupBy("leader", "tile").applyInArrow(
        compare_tile, "node long, parent long"
    )


def _assign_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_with_auto_broadcast(
        df, components.toDF("doc_id", "group"), ["doc_id"], "left"
    )
    return joined.withColumn("group", F.coalesce("group", "doc_id"))


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several groups, with the bucket's largest group as ``leader``."""
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.min_by("group", F.struct(-F.col("count"), "group")).alias("leader"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return skew_join(members, multi_group_buckets.drop("n"), ["bucket"])


def _prefix_buckets(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Re-bucket the members of oversized buckets by their rarest shingles; see :func:`rare_prefixes`."""
    texts = join_with_auto_broadcast(
        texts, members.select("doc_id"), ["doc_id"], "left_semi"
    )

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, batch_texts in document_slices(batches):
            hashes, counts = np.unique(
                shingle_sets(batch_texts, config.shingle_words).hashes,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "shingle": hashes[counts > 1].view(np.int64),
                    "count": counts[counts > 1],
                }
            )

    frequencies = (
        texts.mapInArrow(count_repeated_shingles, "shingle long, count long")
        .groupBy("shingle")
        .sum("count")
    )
    top = (
        frequencies.toDF("shingle", "count")
        .orderBy(F.desc("count"), "shingle")
        .limit(_COMMON_SHINGLES)
        .toArrow()
    )
    common_hashes = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common_hashes)
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        (common_hashes[order], top["count"].to_numpy()[order])
    )

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, batch_texts in document_slices(batches):
            sets = shingle_sets(batch_texts, config.shingle_words)
            offsets, hashes = rare_prefixes(
                sets, config.percent, *broadcast_counts.value
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "prefix": pack(offsets, hashes.view(np.int64))}
            )

    prefixes = join_with_auto_broadcast(
        texts.mapInArrow(compute_prefixes, "doc_id long, prefix array<long>"),
        members,
        ["doc_id"],
    )
    return materialize_as_table(prefixes).select(
        *members.columns, F.explode("prefix").alias("bucket")
    )
