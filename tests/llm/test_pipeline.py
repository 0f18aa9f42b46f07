"""End-to-end pipeline tests on the sample corpus and injected cases. The toxic text and secret are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nearsay.llm.corpus import read_table, resolve_tokenizer_path
from nearsay.llm.packing import assemble_sequences
from nearsay.llm.queries import WORD_VOCABULARY
from nearsay.sources.scratch import materialize_as_table
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df
from tests.llm.test_packing import assert_well_packed, generate_expected_chunks
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

CLEAN_TEXT = " ".join(f"the {number} of {number + 1} and" for number in range(100))


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    injected_texts = {
        20: "you worthless stupid idiot, you pathetic loser",
        21: CLEAN_TEXT,
        22: CLEAN_TEXT.upper(),
        23: CLEAN_TEXT.replace("the 50 ", "the 500 "),
        24: "the password = made_up_123 of the",
    }
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS[:3]),
            *injected_texts.items(),
            (21, CLEAN_TEXT),
            (None, "of the"),
        ],
    )
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize_as_table(
            stage(spark, docs_df, sample_dir)
        )
    return results


def test_each_stage_produces_expected_rows(outputs):
    assert_rows_equal(
        outputs["toxicity"].select("doc_id"), zip([0, 1, 2, 21, 21, 22, 23, 24, None])
    )
    assert_rows_equal(
        outputs["near_duplicates"].select("doc_id"), zip([0, 1, 2, 21, 24, None])
    )
    cleaned_rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (21, CLEAN_TEXT),
        (24, "the [REDACTED] of the"),
        (None, "of the"),
    ]
    assert_rows_equal(outputs["secrets"].select("doc_id", "text"), cleaned_rows)
    chunks_df = outputs["packing"].select("doc_id", "piece", "start", "length")
    assert_rows_equal(
        chunks_df, [chunk[:4] for chunk in generate_expected_chunks(cleaned_rows, 2048)]
    )


def test_packed_sequences_match_tokenized_cleaned_texts(outputs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    texts = dict(collect_sorted_rows(outputs["secrets"].select("doc_id", "text")))
    (sequence,) = assemble_sequences(outputs["packing"]).collect()
    encoded = [
        tokenizer.encode(texts.pop(doc_id) or "", add_special_tokens=False).ids
        for doc_id in sequence.doc_ids
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        token for ids in encoded for token in (*ids, 0)
    ]
    assert not texts


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        outputs[name].dtypes == outputs["input"].dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_full_pipeline_retains_most_of_sample_corpus(spark, data_root):
    packed_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert_well_packed(packed_df, 2048, slack=1.02)
    retained_count = len(set(collect_sorted_rows(packed_df.select("doc_id"))))
    assert (
        0.7
        < retained_count
        / read_table(spark, f"{data_root}/sf0.001", "documents").count()
        < 0.95
    )


def test_empty_tables(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
