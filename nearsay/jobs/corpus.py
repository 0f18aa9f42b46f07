"""Jobs for loading the training corpus for word models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.operators.lines import accepted, parse_keyed_lines, rejected
from nearsay.sources.inputs import read_lines
from nearsay.sources.store import Table


def load_corpus_files(
    spark: SparkSession, folder: str, corpus: str, quarantine: str
) -> Table:
    """Load a directory of ``key:text`` text files into a table of tokenized lines."""
    return load_corpus_lines(read_lines(spark, folder), corpus, quarantine)


def load_corpus_lines(lines: DataFrame, corpus: str, quarantine: str) -> Table:
    """Write each line's key and tokens to the corpus table, and quarantine lines without a colon."""
    parsed = parse_keyed_lines(lines)
    layouts.QUARANTINE.at(lines.sparkSession, quarantine).replace(
        rejected(parsed, "keyed_lines")
    )
    return layouts.CORPUS.at(lines.sparkSession, corpus).replace(accepted(parsed))
