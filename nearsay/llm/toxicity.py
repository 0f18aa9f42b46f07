"""Train the toxicity model on labelled documents and score a corpus with it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.llm.batches import hash_strings, text_slices
from nearsay.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    configure_session,
)
from nearsay.llm.expressions import literal_dataframe
from nearsay.llm.near_duplicates import near_duplicate_groups
from nearsay.llm.toxicity_model import ToxicityModel, Vocabulary, tokenize_words
from nearsay.sources.scratch import materialize, materialize_as_table

THRESHOLD = 0.7

_MIN_TOXIC_DOCUMENTS = 2


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 1500,
    sample_bytes: int = 3_000_000,
    steps: int = 300,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 1 or 0.

    Document frequencies are computed over all labelled documents after removing exact and near
    duplicates. Each cluster, linked by 80% overlap of five-word shingles, contributes its first
    document per label.

    The vocabulary contains every word found in at least two toxic documents. It is collected to the
    driver and adds 48 bytes per word to the model. The network is trained on a sample limited, per
    label, to ``sample_documents`` full texts and ``sample_bytes`` in total.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. If either
    class has no examples, as with empty input, the model classifies nothing as toxic.
    """
    configure_session(documents.sparkSession)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    documents = deduplicate_by_key(documents.select("doc_id", "text"))
    examples = materialize_as_table(
        _deduplicate_per_label(
            join_with_auto_broadcast(documents, materialize(doc_labels), ["doc_id"])
        )
    )
    class_counts = tuple(
        examples.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first()
    )
    labelled_df = join_with_auto_broadcast(documents, examples.drop("size"), ["doc_id"])
    model = ToxicityModel(_build_vocabulary(labelled_df, class_counts))

    sampled_rows = []
    for label in (False, True):
        shuffled_df = examples.filter(F.col("toxic") == label).orderBy(
            F.xxhash64("doc_id")
        )
        remaining_bytes = sample_bytes
        for example in shuffled_df.limit(sample_documents).collect():
            if example.size <= remaining_bytes:
                sampled_rows.append((example.doc_id, label))
                remaining_bytes -= example.size
    sampled_labels = literal_dataframe(
        documents.sparkSession, sampled_rows, "doc_id long, toxic boolean"
    )
    sample = (
        documents.join(F.broadcast(sampled_labels), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    model.fit(
        sample["text"].cast(pa.string()).combine_chunks(),
        sample["toxic"].to_numpy(),
        steps,
    )
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, based on the highest-scoring windows across the full ``text``.

    The score depends only on the text. Null texts and texts without words score 0. All rows, including
    duplicates, and all other columns are preserved; an existing ``score`` column is replaced.
    """
    return documents.withColumn("score", _score_column(documents.sparkSession, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.filter(_score_column(documents.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    configure_session(spark)
    model_broadcast = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice, chunk in text_slices(texts):
            scores[row_slice] = model_broadcast.value.score(chunk)
        return pa.array(scores)

    return toxicity("text")


def _deduplicate_per_label(labelled_df: DataFrame) -> DataFrame:
    """Keep the first document per label in each verified cluster of near-duplicates.

    Otherwise, a heavily duplicated toxic text would inflate the toxic counts of all its words.
    """
    sized_df = labelled_df.selectExpr(
        "bigint(doc_id) AS doc_id", "toxic", "octet_length(text) AS size", "text"
    )
    sized_df = sized_df.filter("size > 0")
    clusters = materialize_as_table(
        near_duplicate_groups(sized_df).select("doc_id", "component_id")
    )
    return (
        join_with_auto_broadcast(sized_df.drop("text"), clusters, ["doc_id"])
        .groupBy("toxic", "component_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("size", "doc_id").alias("size"))
        .select("doc_id", "toxic", "size")
    )


def _build_vocabulary(
    labelled_df: DataFrame, class_counts: tuple[int, int]
) -> Vocabulary:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"]):
                offsets, words = tokenize_words(texts)
                doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
                pair_keys = np.sort(
                    words.indices.to_numpy().astype(np.int64) * len(texts) + doc_indices
                )
                pair_words, pair_docs = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
                )
                is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                    pair_docs
                ]
                counts = np.bincount(
                    2 * pair_words + is_toxic, minlength=2 * len(words.dictionary)
                )
                hashes = hash_strings(words.dictionary).view(np.int64)
                yield pa.record_batch(
                    {"word": hashes, "clean": counts[::2], "toxic": counts[1::2]}
                )

    frequencies = (
        labelled_df.mapInArrow(
            count_document_frequencies, "word long, clean long, toxic long"
        )
        .groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= _MIN_TOXIC_DOCUMENTS)
        .toArrow()
    )
    hashes = frequencies["word"].to_numpy().view(np.uint64)
    counts = np.column_stack(
        [frequencies["clean"].to_numpy(), frequencies["toxic"].to_numpy()]
    )
    order = np.argsort(hashes)
    return Vocabulary(
        hashes[order],
        counts[order].astype(np.float32),
        class_counts,
        _MIN_TOXIC_DOCUMENTS,
    )
