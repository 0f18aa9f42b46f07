"""Writable copies of input tables for the plans that modify them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearsay import layouts
from nearsay.sources.inputs import read_input
from nearsay.sources.scratch import new_scratch_path


def init_output_registry(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """Seed the output ``registry`` from ``standing_queries`` and return its path."""
    table = layouts.REGISTRY.at(spark, f"{output or new_scratch_path(spark)}/registry")
    return table.start_with(read_input(spark, data_dir, "standing_queries")).path


def init_output_dictionary(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    """Seed the output ``dictionary`` from ``synonym_pairs`` and return its path."""
    table = layouts.DICTIONARY.at(
        spark, f"{output or new_scratch_path(spark)}/dictionary"
    )
    return table.start_with(read_input(spark, data_dir, "synonym_pairs")).path
