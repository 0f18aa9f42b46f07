"""Test encoders against reference libraries and verify token store round trips."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nearsay.llm import elias_fano, queries
from nearsay.llm.batches import pack_ids, split_words
from nearsay.llm.corpus import resolve_tokenizer_path
from nearsay.llm.sentence_pieces import decode_documents, encode_documents, piece_codec
from nearsay.llm.token_store import read_token_store, write_token_store
from nearsay.llm.tokens import TextEncoder
from nearsay.llm.word_memo import WordCache
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    generate_random_text,
)
from tests.support import assert_rows_equal

WORD_FILE = resolve_tokenizer_path(queries.WORD_VOCABULARY)
PIECE_FILE = resolve_tokenizer_path(queries.PIECE_VOCABULARY)
TEXTS = st.lists(
    st.text()
    | st.text("aeinstAÉéßÿ .,!'\n▁1", max_size=200)
    | st.text("an ", min_size=70),
    max_size=5,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def encode_with_reference_tokenizer(texts, end_id, path=WORD_FILE):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def generate_expected_token_rows(texts_by_id):
    offset, doc_ids = 0, sorted(texts_by_id)
    for doc_id, ids in zip(
        doc_ids, encode_with_reference_tokenizer(map(texts_by_id.get, doc_ids), 2)
    ):
        yield doc_id, offset, len(ids), serialize_token_ids(ids)
        offset += len(ids)


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_text_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def assert_matches_reference(texts):
        offsets, ids = encoder.encode(pa.array(texts, pa.string()), 7)
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected

    assert_matches_reference()


def test_word_cache_encodes_correctly_after_eviction():
    def encode_as_bytes(words):
        return pack_ids([list(word.encode()) for word in words.to_pylist()])

    cache = WordCache(encode_as_bytes, capacity=50)
    for seed in [1, 2, 1, 3, 2]:
        cache.make_room()
        text = generate_random_text(seed, 80)
        ids = cache.encode(*split_words(pa.array([text])))
        assert ids.to_pylist() == [list(text.replace(" ", "").encode())]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 40), min_size=300))
def test_elias_fano_select_returns_all_encoded_values(values):
    values = sorted(values)
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.select(np.arange(len(sequence))[::-1]).tolist() == values[::-1]


def test_elias_fano_has_near_optimal_size_and_rejects_invalid_input():
    encoded = elias_fano.encode(
        np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    )
    assert 8 * len(encoded) / 10_000 < np.log2(1000) + 2.5
    with pytest.raises(IndexError):
        elias_fano.EliasFano(encoded).select([10_000])
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])


def test_token_store_round_trips_edge_cases_with_full_and_range_reads(
    spark, tmp_path, any_join_strategy
):
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        -(2**63): "least",
        2**63 - 1: "greatest",
    }
    rows = [*texts.items(), (3, "one"), (4, None), (None, "no id")]
    write_token_store(
        create_documents_df(spark, rows), f"{tmp_path}/store", WORD_FILE, end_id=2
    )
    expected = list(generate_expected_token_rows(texts))
    assert_rows_equal(read_token_store(spark, f"{tmp_path}/store"), expected)
    assert_rows_equal(read_token_store(spark, f"{tmp_path}/store", 3, 5), expected[4:7])
    assert_rows_equal(read_token_store(spark, f"{tmp_path}/store", 50, 60), [])


def test_token_store_handles_empty_input(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []), f"{tmp_path}/store", WORD_FILE, end_id=2
    )
    assert_rows_equal(read_token_store(spark, f"{tmp_path}/store"), [])


def test_token_store_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = generate_expected_token_rows(
        read_column_by_id(sample_dir, "documents", "text")
    )
    assert_rows_equal(
        queries.stored_token_ids(spark, sample_dir),
        [(*row, zlib.crc32(ids)) for *row, ids in expected],
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_piece_codec_merges_match_sentencepiece(texts):
    codec = piece_codec(Path(PIECE_FILE).read_bytes())
    texts = pa.array(texts, pa.string())
    codec.check(texts, codec.encode(texts))


def test_piece_codec_check_rejects_incorrect_ids():
    with pytest.raises(ValueError):
        piece_codec(Path(PIECE_FILE).read_bytes()).check(
            pa.array(["hello"]), pack_ids([[5]])
        )


def test_sentencepiece_encodes_and_decodes_edge_cases(spark):
    reference = SentencePieceProcessor(model_file=PIECE_FILE)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), PIECE_FILE, check_every=1
    )
    assert_rows_equal(
        encoded_df, [(n, reference.encode(text or "")) for n, text in rows]
    )
    assert_rows_equal(
        decode_documents(encoded_df, PIECE_FILE),
        [(n, (t or "").replace("▁", " ")) for n, t in rows],
    )
    assert_rows_equal(encode_documents(create_documents_df(spark, []), PIECE_FILE), [])

    malformed_df = spark.sql(
        "VALUES (1, NULL), (2, array(NULL, 99999, -1)) AS damaged(doc_id, ids)"
    )
    assert_rows_equal(
        decode_documents(malformed_df, PIECE_FILE),
        [(1, ""), (2, reference.decode([0, 0]))],
    )


def test_sentencepiece_round_trip_matches_reference_on_sample_corpus(spark, sample_dir):
    def compute_sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference = SentencePieceProcessor(model_file=PIECE_FILE)
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = [
        (
            doc_id,
            len(ids),
            compute_sha256(",".join(map(str, ids))),
            compute_sha256(reference.decode(ids)),
        )
        for doc_id, ids in zip(texts, reference.encode(list(texts.values())))
    ]
    assert_rows_equal(queries.sentence_piece_round_trip(spark, sample_dir), expected)
