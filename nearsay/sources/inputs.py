"""Batch readers for input tables and directories of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.operators.ranking import number_rows
from nearsay.sources.schemas import INPUT_TABLES


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of UTF-8 text files as one row per line, with its source ``file``.

    ``line_id`` is sequential across files, ordered by name. ``loaded_at`` is the file modification time.
    """
    lines = spark.read.text(directory).selectExpr(
        "_metadata.file_modification_time AS loaded_at",
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    return number_lines(lines, "line_id")


def number_lines(lines: DataFrame, output_col: str, offset: int = 0) -> DataFrame:
    """Assign line numbers ordered by ``file`` and ``split``. Rows must still be in read order."""
    with_read_order = lines.withColumn("serial", F.monotonically_increasing_id())
    numbered = number_rows(with_read_order, ["file", "split", "serial"], output_col)
    return numbered.withColumn(output_col, F.col(output_col) + offset).drop(
        "split", "serial"
    )


def repartition_if_small(
    df: DataFrame, key: str, below_bytes: int = 256 * 1024**2
) -> DataFrame:
    """Repartition a small DataFrame by ``key`` so that expensive per-row work uses all cores.

    Spark would otherwise run only one or two tasks. Large inputs have enough splits and are not shuffled.
    """
    if df._jdf.queryExecution().analyzed().stats().sizeInBytes() >= below_bytes:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
