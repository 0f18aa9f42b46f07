"""Corpus table readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.operators.joins import skew_join
from nearsay.session import add_package_to_workers, get_unset_defaults
from nearsay.sources.inputs import input_path, repartition_if_small

# With a few numeric columns per row, a broadcast of this many rows is tens of megabytes.
BROADCAST_ROWS = 1_000_000

_SMALL_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def configure_session(spark: SparkSession) -> None:
    """Ship the package to the workers and cap the Arrow batch size unless a limit is already set."""
    add_package_to_workers(spark)
    for key, value in get_unset_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    ).items():
        spark.conf.set(key, value)


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a table that has too few splits to use every core. Larger tables are not shuffled."""
    return repartition_if_small(
        df, key, _SMALL_SPLIT_BYTES * df.sparkSession.sparkContext.defaultParallelism
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    Keys are checked for duplicates first, so full rows are shuffled only when necessary.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(order_col)).alias("row"))
        .select("row.*")
    )


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a materialized lookup table with a few numeric columns per key.

    Triggers a count of ``lookup_df``. If it has at most ``BROADCAST_ROWS`` rows, it is broadcast to
    avoid shuffling the wide side. Otherwise this uses a shuffle join whose skewed keys Spark can split.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(on), how)
    joined = skew_join(df.select(*on, F.struct("*").alias("row")), lookup_df, on, how)
    return joined.select(
        "row.*", *(name for name in joined.columns if name not in (*on, "row"))
    )
