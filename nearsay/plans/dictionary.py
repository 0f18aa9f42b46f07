"""Plans for building, serving and auditing the synonym dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.jobs.dictionary import (
    export_synonym_files,
    load_model_synonyms,
    load_synonym_lines,
)
from nearsay.operators import dictionary, graph
from nearsay.operators.statuses import get_searchable_posts
from nearsay.plans.starting_state import init_output_dictionary
from nearsay.session import run_concurrently
from nearsay.sources.inputs import input_path, read_input, read_inputs
from nearsay.sources.scratch import materialize, new_scratch_path
from nearsay.sources.store import Table

# First vocabulary rank whose neighbours are not yet cached in the stored dictionary.
FIRST_UNCACHED_RANK = 32070


def load_synonym_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the curated synonyms into the dictionary and return the result.

    Writes ``dictionary`` and ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    lines = read_input(spark, data_dir, "synonym_lines")
    dictionary_path = init_output_dictionary(spark, data_dir, output)
    return load_synonym_lines(lines, dictionary_path, f"{output}/quarantine").read()


def cache_model_synonyms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each uncached word's ten nearest neighbours into the dictionary and return the result.

    Writes ``dictionary``.
    """
    model_path = input_path(data_dir, "word_vectors")
    dictionary_path = init_output_dictionary(spark, data_dir, output)
    return load_model_synonyms(
        spark, model_path, dictionary_path, start_rank=FIRST_UNCACHED_RANK
    ).read()


def concurrent_dictionary_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Concurrently upsert synonyms from two model rank ranges and the curated lines into the dictionary.

    Writes ``dictionary`` and ``quarantine``. If a load fails, the others finish before its error is
    raised, and the failed job can be rerun independently.
    """
    output = output or new_scratch_path(spark)
    model_path = input_path(data_dir, "word_vectors")
    dictionary_path = init_output_dictionary(spark, data_dir, output)
    lines = read_input(spark, data_dir, "synonym_lines")
    run_concurrently(
        spark,
        lambda: load_model_synonyms(
            spark,
            model_path,
            dictionary_path,
            start_rank=-(2**63),
            end_rank=FIRST_UNCACHED_RANK,
        ),
        lambda: load_model_synonyms(
            spark, model_path, dictionary_path, start_rank=FIRST_UNCACHED_RANK
        ),
        lambda: load_synonym_lines(lines, dictionary_path, f"{output}/quarantine"),
    )
    return layouts.DICTIONARY.at(spark, dictionary_path).read()


def vocabulary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model word's dictionary key, including missing keys and key collisions."""
    return dictionary.audit_keys(read_input(spark, data_dir, "word_vectors"))


def ordered_synonym_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one synonym list per word, sorted by ascending score."""
    return dictionary.collect_synonym_lists(
        read_input(spark, data_dir, "synonym_pairs")
    )


def export_synonym_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dictionary as ``word;syn1,syn2`` lines.

    Writes text files to ``synonyms``, and pairs that the format cannot represent to ``left_out``.
    """
    output = output or new_scratch_path(spark)
    pairs_path = input_path(data_dir, "synonym_pairs")
    return export_synonym_files(
        spark, pairs_path, f"{output}/synonyms", f"{output}/left_out"
    )


def symmetrize_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every pair in both directions, labelled as mutual, stored or added.

    Writes the symmetric ``dictionary``.
    """
    symmetric_pairs = materialize(
        dictionary.symmetrize(read_input(spark, data_dir, "synonym_pairs"))
    )
    _open_output_dictionary(spark, output).replace(symmetric_pairs)
    return symmetric_pairs


def prune_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify pairs by synonym usage: ``unseen``, ``too_common`` (over 5% of posts) or ``keep``.

    Writes the ``keep`` pairs to ``dictionary``.
    """
    pairs, statuses = read_inputs(spark, data_dir, "synonym_pairs", "statuses")
    classified_pairs = materialize(
        dictionary.classify_synonym_usage(pairs, get_searchable_posts(statuses))
    )
    _open_output_dictionary(spark, output).replace(
        classified_pairs.filter("verdict = 'keep'")
    )
    return classified_pairs.drop("score")


def rescore_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored pair's cosine similarity in the current model, and its score drift."""
    return dictionary.rescore(
        *read_inputs(spark, data_dir, "synonym_pairs", "word_vectors")
    )


def synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of high-scoring synonym pairs."""
    return graph.find_synonym_groups(read_input(spark, data_dir, "synonym_pairs"))


def synonym_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank, a measure of how likely repeated expansion is to reach it."""
    return graph.compute_pagerank(read_input(spark, data_dir, "synonym_pairs"))


def _open_output_dictionary(spark: SparkSession, output: str | None) -> Table:
    return layouts.DICTIONARY.at(
        spark, f"{output or new_scratch_path(spark)}/dictionary"
    )
