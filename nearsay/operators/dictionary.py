"""The synonym dictionary: one row per ``word`` and ``synonym``, with a ``score``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import ascii_only
from nearsay.operators.index import post_count, count_posts_per_term
from nearsay.operators.joins import skew_join
from nearsay.operators.lines import accepted, parse_synonym_lines
from nearsay.operators.neighbours import DEFAULT_NEIGHBOURS, nearest_words, with_cosines
from nearsay.sources.scratch import materialize_as_table

FILE_SCORE = 1.0

# Above this fraction of the vocabulary, it is cheaper to find neighbours for the whole model at once.
_MAX_MODEL_FRACTION = 2 / 3


def parse_file_pairs(lines: DataFrame) -> DataFrame:
    """Parse synonym lines into one scored pair per line and distinct synonym, keeping ``loaded_at``."""
    return (
        accepted(parse_synonym_lines(lines))
        .select("word", F.explode_outer("synonyms").alias("synonym"), "loaded_at")
        .withColumn("score", F.lit(FILE_SCORE))
    )


def build_file_dictionary(lines: DataFrame) -> DataFrame:
    """Build a deduplicated dictionary from synonym lines."""
    return parse_file_pairs(lines).drop("loaded_at").distinct()


def assign_dictionary_keys(headwords: DataFrame, vectors: DataFrame) -> DataFrame:
    """Assign the dictionary key under which each headword's neighbours are stored.

    A word is normalized to its ``cleaned``, ASCII-only form, and is skipped if that is not in the
    model. The key is lowercased so that lowercase searches find it, unless the lowercase form is a
    model word with its own neighbours.
    """
    words = headwords.withColumn("cleaned", ascii_only("word")).withColumn(
        "folded", F.lower("cleaned")
    )
    for form in ("cleaned", "folded"):
        vocabulary = vectors.selectExpr(f"word AS {form}", f"true AS has_{form}")
        words = skew_join(words, vocabulary, [form], "left")
    return words.selectExpr(
        *headwords.columns,
        "cleaned",
        """CASE WHEN cleaned = '' OR has_cleaned IS NULL THEN 'skipped'
                WHEN has_folded THEN 'kept' ELSE 'folded' END AS outcome""",
        "CASE outcome WHEN 'kept' THEN cleaned WHEN 'folded' THEN folded END AS dictionary_key",
    )


def audit_keys(vectors: DataFrame) -> DataFrame:
    """Return every model word with its dictionary key and the number of words sharing that key."""
    keyed_words = assign_dictionary_keys(vectors.select("word"), vectors)
    key_counts = keyed_words.groupBy("dictionary_key").agg(
        F.count("*").alias("key_words")
    )
    audited = skew_join(keyed_words, key_counts, ["dictionary_key"], "left").fillna(
        0, "key_words"
    )
    return audited.select(*keyed_words.columns, "key_words")


def filter_by_rank_range(
    vectors: DataFrame, start_rank: int, end_rank: int | None = None
) -> DataFrame:
    """Keep model words ranked from ``start_rank`` (inclusive) to ``end_rank`` (exclusive)."""
    from_start = vectors.filter(F.col("word_rank") >= start_rank)
    return (
        from_start
        if end_rank is None
        else from_start.filter(F.col("word_rank") < end_rank)
    )


def build_model_dictionary(
    headwords: DataFrame, vectors: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Build a dictionary of each headword's ``k`` nearest neighbours in the whole model.

    Neighbour lists with the same key are merged. A duplicate pair takes its score from the headword
    with the largest ``word_rank``.
    """
    keyed_headwords = materialize_as_table(
        assign_dictionary_keys(headwords.select("word", "word_rank"), vectors)
        .filter("dictionary_key IS NOT NULL")
        .groupBy(F.col("cleaned").alias("word"), "dictionary_key")
        .agg(F.max("word_rank").alias("head_rank"))
    )
    search_all_words = (
        headwords is vectors
        or keyed_headwords.count() > _MAX_MODEL_FRACTION * vectors.count()
    )
    neighbours = nearest_words(
        (
            vectors
            if search_all_words
            else vectors.join(keyed_headwords, "word", "left_semi")
        ),
        vectors,
        k,
    )
    return (
        neighbours.join(keyed_headwords, "word")
        .groupBy(F.col("dictionary_key").alias("word"), "synonym")
        .agg(F.max_by("score", "head_rank").alias("score"))
    )


def upsert_pairs(dictionary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Upsert pairs into a dictionary, overwriting the scores of existing pairs."""
    return dictionary.join(pairs, ["word", "synonym"], "left_anti").unionByName(pairs)


def collect_synonym_lists(dictionary: DataFrame) -> DataFrame:
    """Collect each word's ``synonyms`` into an array sorted by ascending score, then by code point."""
    return dictionary.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("score", "synonym")))["synonym"].alias(
            "synonyms"
        ),
        F.count("*").cast("int").alias("synonym_count"),
        F.max("score").alias("best_score"),
    )


def symmetrize(dictionary: DataFrame) -> DataFrame:
    """Return every edge in both directions, with the higher score and each direction's ``origin``."""
    bidirectional_edges = get_edges(dictionary).selectExpr(
        "stack(2, word, synonym, true, synonym, word, false) AS (word, synonym, is_stored)",
        "score",
    )
    origin_sql = "CASE WHEN count(*) = 2 THEN 'mutual' WHEN bool_or(is_stored) THEN 'stored' ELSE 'added' END"
    return bidirectional_edges.groupBy("word", "synonym").agg(
        F.max("score").alias("score"), F.expr(origin_sql).alias("origin")
    )


def get_edges(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary's pairs, excluding self-loops and empty strings."""
    return dictionary.filter("word <> '' AND synonym <> '' AND word <> synonym")


def with_export_rejection_reason(dictionary: DataFrame) -> DataFrame:
    """Add the ``reason`` a pair cannot be exported in ``word;syn1,syn2`` format, or null if it can."""
    return dictionary.withColumn(
        "reason",
        F.when(F.expr("word = '' OR synonym = ''"), "empty")
        .when(F.expr("contains(word, ';') OR contains(synonym, ',')"), "delimiter")
        .when(F.concat("word", "synonym").rlike(r"[\r\n]"), "line_break"),
    )


def format_synonym_lines(dictionary: DataFrame) -> DataFrame:
    """Format the exportable pairs as one ``word;syn1,syn2`` line per word."""
    synonym_lists = collect_synonym_lists(
        accepted(with_export_rejection_reason(dictionary))
    )
    return synonym_lists.selectExpr(
        "word", "concat(word, ';', array_join(synonyms, ',')) AS line"
    )


def classify_synonym_usage(
    dictionary: DataFrame, posts: DataFrame, max_post_fraction: float = 0.05
) -> DataFrame:
    """Add the number of ``posts`` containing each synonym and a ``verdict``: unseen, too_common or keep."""
    post_counts = count_posts_per_term(posts).toDF("synonym", "posts")
    verdict = (
        F.when(F.col("posts") == 0, "unseen")
        .when(
            F.try_divide("posts", post_count(posts)) > max_post_fraction, "too_common"
        )
        .otherwise("keep")
    )
    with_counts = skew_join(dictionary, post_counts, ["synonym"], "left").fillna(
        0, "posts"
    )
    return with_counts.select(*dictionary.columns, "posts", verdict.alias("verdict"))


def rescore(dictionary: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compare each stored score with the pair's cosine similarity, where the model has both words."""
    return with_cosines(dictionary, vectors, "left").selectExpr(
        "word",
        "synonym",
        "score AS stored_score",
        """CASE WHEN of_word IS NULL THEN if(of_synonym IS NULL, 'neither', 'synonym_only')
                ELSE if(of_synonym IS NULL, 'word_only', 'both') END AS coverage""",
        "cosine AS model_score",
        "cosine - score AS drift",
    )
