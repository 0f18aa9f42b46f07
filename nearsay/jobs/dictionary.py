"""Jobs for loading the synonym dictionary from files or a word model, and for exporting it."""

from __future__ import annotations

import logging
import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.operators.dictionary import (
    format_synonym_lines,
    build_file_dictionary,
    build_model_dictionary,
    filter_by_rank_range,
    with_export_rejection_reason,
)
from nearsay.operators.lines import parse_synonym_lines, rejected
from nearsay.operators.neighbours import DEFAULT_NEIGHBOURS
from nearsay.sources import files
from nearsay.sources.inputs import read_lines
from nearsay.sources.scratch import materialize
from nearsay.sources.store import Table

WORDS_PER_STEP = 1_000_000

_log = logging.getLogger(__name__)


def load_synonym_files(
    spark: SparkSession, folder: str, dictionary: str, quarantine: str
) -> Table:
    """Merge a directory of ``word;syn1,syn2`` text files into the dictionary."""
    return load_synonym_lines(read_lines(spark, folder), dictionary, quarantine)


def load_synonym_lines(lines: DataFrame, dictionary: str, quarantine: str) -> Table:
    """Upsert synonym pairs with score 1.0, and overwrite the quarantine with this load's invalid lines."""
    spark = lines.sparkSession
    rejected_lines = rejected(parse_synonym_lines(lines), "synonym_lines")
    layouts.QUARANTINE.at(spark, quarantine).replace(rejected_lines)
    return layouts.DICTIONARY.at(spark, dictionary).append(build_file_dictionary(lines))


def load_model_synonyms(
    spark: SparkSession,
    model: str,
    dictionary: str,
    start_rank: int = 0,
    end_rank: int | None = None,
    neighbours: int = DEFAULT_NEIGHBOURS,
    words_per_step: int = WORDS_PER_STEP,
) -> Table:
    """Upsert the nearest neighbours of model words ranked in ``[start_rank, end_rank)`` into the dictionary.

    The range is processed in batches, each written as it completes. An interrupted run can be resumed
    from the last logged rank and produces the same dictionary as an uninterrupted run.
    """
    vectors = layouts.WORD_VECTORS.at(spark, model).require().read()
    table = layouts.DICTIONARY.at(spark, dictionary)
    headwords = filter_by_rank_range(vectors, start_rank, end_rank)
    for start, end in pairwise(_batch_boundaries(headwords, words_per_step)):
        table.append(
            build_model_dictionary(
                filter_by_rank_range(vectors, start, end), vectors, neighbours
            )
        )
        _log.info(
            "stored the synonyms of ranks below %d; a new run can start there", end
        )
    return table


def _batch_boundaries(headwords: DataFrame, words_per_step: int) -> list[int]:
    """Return rank boundaries that split the headwords into roughly equal batches, even if ranks have gaps."""
    count, min_rank, max_rank = headwords.select(
        F.count("*"), F.min("word_rank"), F.max("word_rank")
    ).first()
    num_batches = math.ceil(count / words_per_step)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        headwords.approxQuantile("word_rank", probabilities, 0.1 / num_batches)
        if probabilities
        else []
    )
    return (
        sorted(
            {
                min_rank,
                *(int(q) for q in quantiles if min_rank < q <= max_rank),
                max_rank + 1,
            }
        )
        if count
        else []
    )


def export_synonym_files(
    spark: SparkSession, dictionary: str, folder: str, left_out: str
) -> DataFrame:
    """Export the dictionary to a directory of UTF-8 text files and return each word's line.

    Pairs that the format cannot represent are written to the ``left_out`` table with a rejection reason.
    Files are never overwritten: the write is skipped if the directory already contains the same lines,
    and falls back to ``FOLDER-2``, ``FOLDER-3`` and so on if it contains anything else.
    """
    pairs = layouts.DICTIONARY.at(spark, dictionary).require().read()
    excluded_pairs = with_export_rejection_reason(pairs).filter("reason IS NOT NULL")
    report = layouts.EXCLUDED_PAIRS.at(spark, left_out).replace(excluded_pairs)
    lines = materialize(format_synonym_lines(pairs))
    output_path = _write_lines_if_absent(lines.select("line"), folder.rstrip("/"))
    _log.info(
        "exported to %s; %d pairs left out, see %s",
        output_path,
        report.read().count(),
        left_out,
    )
    return lines


def _write_lines_if_absent(lines: DataFrame, folder: str) -> str:
    spark = lines.sparkSession
    output_path = folder
    attempt = 1
    while files.exists(spark, output_path):
        if files.exists(spark, f"{output_path}/_SUCCESS"):
            existing_lines = spark.read.text(output_path)
            if (
                existing_lines.exceptAll(lines)
                .union(lines.exceptAll(existing_lines))
                .isEmpty()
            ):
                return output_path
        attempt += 1
        output_path = f"{folder}-{attempt}"
    lines.write.text(output_path)
    return output_path
