"""Pipeline that converts raw documents into packed training sequences.

Each stage processes the full output of the previous stage and is written to shared storage before the
next one starts, so losing an executor only requires recomputing part of one stage.

Null and empty texts pass through every stage and are packed as a single end-of-document token. Texts are
never truncated. Rows with the same id are deduplicated in the near-duplicate stage; rows with a null id
are never treated as duplicates. All stages except the last preserve their input columns. Empty inputs
produce empty outputs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from nearsay.llm.corpus import read_table, spread
from nearsay.llm.near_duplicates import drop_near_duplicates
from nearsay.llm.packing import pack_pieces
from nearsay.llm.queries import chunk_with_checksums, train_corpus_toxicity_model
from nearsay.llm.secrets import redact_secrets
from nearsay.llm.toxicity import drop_toxic
from nearsay.session import build_session
from nearsay.sources.scratch import new_scratch_path


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus in ``sf_dir``."""
    return drop_toxic(spread(docs), train_corpus_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs)


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace credentials in each document with a placeholder."""
    return redact_secrets(docs)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack document chunks into 2048-token sequences, returning each chunk's token ``ids`` and position."""
    return pack_pieces(chunk_with_checksums(docs))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("secrets", with_secrets_redacted),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each to a new ``output_dir/<stage>`` directory."""
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output)
