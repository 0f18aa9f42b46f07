"""Store a corpus as a single array of token ids, sorted by ``doc_id``, with Elias-Fano boundaries.

A store is a directory with two tables. Both are written by Spark, so any file system works and
retried tasks leave no partial output.

``segments`` splits the array at document boundaries into chunks of about 1-2 MB. Each row holds ``ids``
(packed unsigned little-endian integers of ``id_bytes`` each), plus ``boundaries`` and ``doc_ids``
encoded with :mod:`elias_fano` relative to the segment's first value. This costs about two bytes per
document, compared with sixteen for plain offset and id tables.

``shards`` holds the ``shard_start`` of each shard, the consecutive segments written by one task. It is
written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.llm import elias_fano
from nearsay.llm.batches import document_slices, lengths_to_offsets, pack_bytes
from nearsay.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    configure_session,
)
from nearsay.llm.tokens import broadcast_tokenizer, text_encoder

_SEGMENTS_SCHEMA = (
    "shard bigint, start_in_shard bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint,"
    " id_bytes bigint, doc_ids binary, boundaries binary, ids binary"
)
_SHARDS_SCHEMA = "shard bigint, shard_start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Rows are large, so keep row groups small to limit the size of read batches.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_store(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write a new store.

    A null or empty text is stored as just the end id, and a very long text enlarges its segment. Rows
    are deduplicated by ``doc_id``, keeping the greatest text; rows with a null ``doc_id`` are dropped.
    Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens_written = None, 0
        for doc_ids, texts in document_slices(batches):
            encoder = text_encoder(tokenizer_broadcast.value)
            id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
            boundaries, ids = encoder.encode(texts, end_id)
            doc_ids = doc_ids.to_numpy()
            shard = doc_ids[0] if shard is None else shard
            segment = {
                "shard": shard,
                "start_in_shard": tokens_written,
                "n_tokens": len(ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "id_bytes": id_bytes,
                "doc_ids": elias_fano.encode((doc_ids - doc_ids[0]).view(np.uint64)),
                "boundaries": elias_fano.encode(boundaries),
                "ids": ids.astype(f"<u{id_bytes}").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment])
            tokens_written += len(ids)

    sorted_df = deduplicate_by_key(documents.select("doc_id", "text")).orderBy("doc_id")
    sorted_df.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    sizes_df = (
        _read_segments(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_sizes = sizes_df.toArrow().sort_by("shard")
    starts = {
        "shard": shard_sizes["shard"],
        "shard_start": lengths_to_offsets(shard_sizes["size"].to_numpy())[:-1],
    }
    spark.createDataFrame(pa.table(starts), _SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_store(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read the ``start`` offset, ``n_tokens`` and ``ids`` of each document in an inclusive id range.

    Token ids are returned as unsigned little-endian 32-bit integers. Segments outside the range are
    skipped, and within a segment only the boundaries of the requested documents are decoded.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _unpack_segment(
                    batch.slice(row, 1).to_pylist()[0], first_doc_id, last_doc_id
                )

    configure_session(spark)
    overlaps = (F.col("last_doc_id") >= first_doc_id) & (
        F.col("first_doc_id") <= last_doc_id
    )
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    segments = join_with_auto_broadcast(
        _read_segments(spark, path).filter(overlaps), shards, ["shard"]
    )
    return segments.mapInArrow(decode_segments, _DOCUMENTS_SCHEMA)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _unpack_segment(
    segment: dict, first_doc_id: int, last_doc_id: int
) -> pa.RecordBatch:
    encoded_doc_ids = elias_fano.EliasFano(segment["doc_ids"])
    doc_ids = (
        encoded_doc_ids.select(np.arange(len(encoded_doc_ids))).view(np.int64)
        + segment["first_doc_id"]
    )
    start = np.searchsorted(doc_ids, first_doc_id)
    end = max(start, np.searchsorted(doc_ids, last_doc_id, side="right"))
    offsets = (
        elias_fano.EliasFano(segment["boundaries"])
        .select(np.arange(start, end + 1))
        .view(np.int64)
    )
    ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
        offsets[0] : offsets[-1]
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids[start:end],
            "start": segment["shard_start"] + segment["start_in_shard"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack_bytes(
                4 * (offsets - offsets[0]), ids.astype("<u4"), pa.binary()
            ),
        }
    )
