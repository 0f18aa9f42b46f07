"""Queries that apply the corpus operators to full tables. Each has the signature ``query(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.llm.corpus import read_table, spread, resolve_tokenizer_path
from nearsay.llm.licenses import find_licenses
from nearsay.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from nearsay.llm.packing import chunk_documents, pack_pieces
from nearsay.llm.secrets import BASE_RULES, find_secrets
from nearsay.llm.sentence_pieces import encode_documents
from nearsay.llm.token_store import read_token_store, write_token_store
from nearsay.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from nearsay.llm.toxicity_model import ToxicityModel
from nearsay.llm.vector_search import nearest_neighbours
from nearsay.sources.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those matches, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and checksum."""
    return build_packing_plan(_read_texts(spark, data_dir))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk and pack documents, replacing each piece's token ids with their checksum."""
    return pack_pieces(chunk_with_checksums(documents).drop("ids"))


def chunk_with_checksums(documents: DataFrame) -> DataFrame:
    """Split documents into pieces, each with its token ``ids`` and their CRC32 checksum."""
    pieces = chunk_documents(
        documents, resolve_tokenizer_path(WORD_VOCABULARY), end_id=0
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(_read_texts(spark, data_dir), labels)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the location and quality of each match."""
    return find_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.col("licenses").alias("findings"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and checksum."""
    store_path = new_scratch_path(spark)
    documents = read_table(spark, data_dir, "documents")
    write_token_store(
        documents, store_path, resolve_tokenizer_path(WORD_VOCABULARY), end_id=2
    )
    stored = read_token_store(spark, store_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PIECE_VOCABULARY),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents")).select("doc_id", "text")
