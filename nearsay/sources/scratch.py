"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nearsay.session import is_local_mode


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="nearsay-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/nearsay-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The result survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, so the optimizer knows its size and any session can read it."""
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return (
        (target_session or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(scratch_path)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a block. Lineage is retained to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
