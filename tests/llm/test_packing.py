"""Test sequence packing against a sequential best-fit decreasing baseline."""

import bisect
import random
import zlib
from collections import Counter

import pytest

from nearsay.llm import queries
from nearsay.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tests.llm.samples import EDGE_CASE_TEXTS, read_column_by_id, create_documents_df
from tests.llm.test_tokens import (
    WORD_FILE,
    serialize_token_ids,
    encode_with_reference_tokenizer,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def count_best_fit_sequences(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(packed_df, capacity, slack=1.01):
    placements = sorted(
        collect_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= slack * count_best_fit_sequences(
        [row[2] for row in placements], capacity
    )


def generate_expected_chunks(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, encode_with_reference_tokenizer([text for _, text in rows], 0)
    ):
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), serialize_token_ids(chunk)


def create_lengths_df(spark, lengths):
    return create_documents_df(spark, zip(lengths)).withColumnRenamed(
        "doc_id", "length"
    )


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(0).choices(range(1, 65), k=2000) + [20] * 1000,
        [1] * 1000,
        [33] * 50 + [64] * 5,
    ],
    ids=["a third equal", "all tiny", "none share"],
)
def test_sequence_count_is_close_to_sequential_best_fit(
    spark, like_large_data, lengths
):
    packed_df = pack_pieces(create_lengths_df(spark, lengths), 64)
    assert_rows_equal(
        packed_df.select("length", "id", "size"),
        [(length, "extra", "extra") for length in lengths],
    )
    assert_well_packed(packed_df, 64)


def test_handles_invalid_lengths_and_empty_tables(spark):
    packed_df = pack_pieces(create_lengths_df(spark, [None, 0, 2**40, 8]), 8)
    placements_df = packed_df.select("length", "sequence_id", "offset")
    assert_rows_equal(
        placements_df,
        [(None, None, None), (0, None, None), (2**40, None, None), (8, 0, 0)],
    )
    assert_rows_equal(
        pack_pieces(chunk_documents(create_documents_df(spark, []), WORD_FILE, 0)), []
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a " * 63), (20, "a " * 64)]
    packed_df = pack_pieces(
        chunk_documents(create_documents_df(spark, rows), WORD_FILE, 0, 64), 64
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), generate_expected_chunks(rows, 64)
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, token_bytes in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_packs_sample_corpus(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    expected = generate_expected_chunks(
        list(read_column_by_id(sample_dir, "documents", "text").items()), 2048
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*row, zlib.crc32(token_bytes)) for *row, token_bytes in expected],
    )
    assert_well_packed(packed_df, 2048, slack=1.004)
