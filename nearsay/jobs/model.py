"""Job for importing pretrained word vectors."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearsay import layouts
from nearsay.operators.lines import accepted, parse_vector_lines, rejected
from nearsay.operators.ranking import earliest_per_key, number_rows
from nearsay.sources.inputs import read_lines
from nearsay.sources.store import Table


def import_word_vectors(
    spark: SparkSession, files: str, width: int, model: str, quarantine: str
) -> Table:
    """Import a model from word2vec text files with one word and ``width`` components per line.

    Words are ranked in line order and deduplicated, keeping the first vector. Lines with the wrong number
    of components, including header lines, are quarantined.
    """
    parsed = parse_vector_lines(read_lines(spark, files), width)
    layouts.QUARANTINE.at(spark, quarantine).replace(rejected(parsed, "word_vectors"))
    vectors = earliest_per_key(
        accepted(parsed).select("word", "vector", "line_id"), ["word"], ["line_id"]
    )
    return layouts.WORD_VECTORS.at(spark, model).replace(
        number_rows(vectors, ["line_id"], "word_rank")
    )
