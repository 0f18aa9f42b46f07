"""Synonym search over long documents, where frequent words have a high document frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.vectors import is_nonzero, is_finite
from nearsay.operators.expansion import get_usable_pairs
from nearsay.operators.index import build_postings
from nearsay.operators.joins import fan_out_join
from nearsay.operators.neighbours import nearest_words
from nearsay.operators.ranking import number_rows
from nearsay.sources.inputs import repartition_if_small
from nearsay.sources.scratch import materialize


def search_frequent_words(
    documents: DataFrame, embeddings: DataFrame, width: int = 64
) -> DataFrame:
    """Assign embeddings to the most frequent tokens and count their exact and expanded document matches.

    Postings are packed into smallint arrays, one row per term and block of up to 65,536 documents.
    Expanding a word unions a few of these arrays, and a term's cost scales with its document frequency.
    """
    postings = materialize(_build_packed_postings(documents))
    doc_counts = postings.groupBy(F.col("term").alias("word")).agg(
        F.sum(F.size("slots")).alias("exact_docs")
    )
    valid_vectors = embeddings.selectExpr("vec_id", "embedding AS vector").filter(
        (F.size("vector") == width) & is_finite("vector") & is_nonzero("vector")
    )
    words = materialize(
        number_rows(doc_counts, [F.desc("exact_docs"), "word"], "place").join(
            number_rows(valid_vectors, ["vec_id"], "place"), "place"
        )
    )
    synonyms = get_usable_pairs(nearest_words(words, words)).select("word", "synonym")
    terms = materialize(words.selectExpr("word", "word AS term").union(synonyms))
    expanded_counts = (
        fan_out_join(postings, terms, ["term"])
        .repartition("word", "block")
        .groupBy("word", "block")
        .agg(F.expr("size(array_distinct(flatten(collect_list(slots)))) AS documents"))
        .groupBy("word")
        .agg(F.sum("documents").alias("expanded_docs"))
    )
    return words.select("word", "exact_docs").join(expanded_counts, "word")


def _build_packed_postings(documents: DataFrame) -> DataFrame:
    # Serial numbers are dense per partition, even for sparse ids. Sorting keeps them stable on task retries.
    numbered_docs = (
        repartition_if_small(documents.select("doc_id", "text"), "doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.monotonically_increasing_id().alias("serial"), "text")
    )
    # Bits 33 and up hold the partition id. Each block covers 4,096 rows from each of 16 partitions.
    slotted_docs = numbered_docs.selectExpr(
        "serial & ~((15L << 33) | 4095) AS block",
        "smallint(((serial >> 33) & 15) * 4096 + (serial & 4095) - 32768) AS slot",
        "text",
    )
    return (
        build_postings(slotted_docs)
        .groupBy("term", "block")
        .agg(F.collect_list("slot").alias("slots"))
    )
