"""Encode and decode text with a SentencePiece BPE model.

Merging is implemented in :mod:`pair_agenda`. Text is first split at boundaries that no piece can span,
so each distinct segment is encoded once and cached. The ``sentencepiece`` library loads the model,
normalizes and decodes text, and validates a sample of the encodings in every batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from nearsay.llm.batches import (
    code_points,
    document_slices,
    lengths_to_offsets,
    pack,
    pack_bytes,
    unpack,
)
from nearsay.llm.corpus import configure_session
from nearsay.llm.pair_agenda import FIRST_PIECE_ID, REMOVED_SYMBOL, BpeMerger
from nearsay.llm.word_memo import WordCache


def encode_documents(
    documents: DataFrame,
    model_path: str,
    check_every: int = 16,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` and return its ``doc_id`` and token ``ids``, without BOS or EOS tokens.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text. Every text is encoded. The
    first text in each batch and every ``check_every``-th after it are also encoded by ``sentencepiece``,
    and the job fails on a mismatch, as happens with a unigram model.

    Returns one row per input row, including duplicates and rows with a null id. A null or empty text
    has no tokens. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    model = _broadcast_model(documents.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in document_slices(batches):
            codec = piece_codec(model.value)
            ids = codec.encode(texts)
            codec.check(texts[::check_every], ids[::check_every])
            decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})

    schema = "doc_id bigint, ids array<int>" + ", decoded string" * with_decoded
    return documents.select("doc_id", "text").mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``text``.

    A null array decodes to an empty string, null token ids are skipped, and out-of-vocabulary ids
    decode as the unknown token.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = piece_codec(model.value).decode(batch["ids"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "text": texts}
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    configure_session(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> SentencePieceCodec:
    """Return the per-process codec, so all tasks in the process share its segment cache."""
    return SentencePieceCodec(model)


class SentencePieceCodec:
    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        vocab_size = processor.get_piece_size()
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in range(vocab_size)
            if not any(is_special(piece_id) for is_special in special_token_checks)
        }
        self._agenda = BpeMerger(pieces)
        self._memo = WordCache(self._encode_stretches)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._symbol_ids = np.full(FIRST_PIECE_ID + vocab_size, -1, np.int32)
        # Whether text can be split between two bytes: never inside a UTF-8 character or a vocabulary piece.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for piece, (piece_id, _) in pieces.items():
            self._symbol_ids[
                ord(piece) if len(piece) == 1 else FIRST_PIECE_ID + piece_id
            ] = piece_id
            for pair in pairwise(piece.encode()):
                self._can_cut[pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._library.normalize(text).encode() for text in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in normalized], np.int64)
        )
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self._memo.make_room()
        ids = self._memo.encode(
            np.searchsorted(boundaries, text_offsets),
            pack_bytes(boundaries, data, pa.string()),
        )
        return (
            ids
            if self._library.is_byte(int(self._byte_ids[0]))
            else self._fuse_unknowns(ids)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets, values = unpack(ids)
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        values = values.drop_null().to_numpy()
        is_known = (values >= 0) & (values < self._library.get_piece_size())
        values = np.where(is_known, values, self._library.unk_id())
        rows = (values[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [self._library.decode(row) if row else "" for row in rows], pa.string()
        )

    def check(self, texts: pa.Array, ids: pa.ListArray) -> None:
        for text, actual_ids in zip(texts.to_pylist(), ids):
            if self._library.encode(text) != actual_ids.values.to_numpy().tolist():
                raise ValueError(
                    "the library gives other ids: is this a plain merge-type vocabulary?"
                )

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each segment, using byte fallback for out-of-vocabulary characters."""
        offsets, characters = code_points(segments)
        symbols = self._agenda.merge(offsets, characters)
        ids = self._symbol_ids[symbols]
        token_counts = (symbols != REMOVED_SYMBOL).astype(np.int64)
        is_oov = (ids < 0) & (symbols != REMOVED_SYMBOL)
        oov_chars = characters[is_oov]
        token_counts[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_chars, side="right"
        )
        ids = np.repeat(ids, token_counts)
        ids[ids < 0] = self._byte_ids[
            np.frombuffer(oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return pack(lengths_to_offsets(token_counts)[offsets], ids)

    def _fuse_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        offsets, values = unpack(ids)
        is_unknown = values.to_numpy() == self._library.unk_id()
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        keep_mask = ~(is_unknown & follows_unknown[:-1])
        return pack(lengths_to_offsets(keep_mask)[offsets], values.filter(keep_mask))
