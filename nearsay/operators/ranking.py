"""Top-k selection and row numbering that avoid shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearsay.functions.literals import look_up
from nearsay.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per key.
    This only holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with nulls sorted first."""
    return _select_row_per_key(F.max_by, df, keys, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with nulls sorted first."""
    return _select_row_per_key(F.min_by, df, keys, order_by)


def _select_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order_by)).alias("picked")
    )
    return selected.select(*keys, "picked.*")


def number_rows(df: DataFrame, order_by: Order, index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index in global sort order.

    Range partitions are sorted in parallel, then offset by the row count of all preceding
    partitions. Only one summary row per partition is collected to the driver.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets, rows_before = {0: 0}, 0
    partition_stats = partitioned.groupBy("_range").agg(F.count("*"), F.min("_serial"))
    for partition_id, row_count, first_serial in sorted(partition_stats.collect()):
        offsets[partition_id] = rows_before - first_serial
        rows_before += row_count
    offset = F.expr(
        look_up(
            [offsets.get(partition_id, 0) for partition_id in range(max(offsets) + 1)],
            "_range",
        )
    )
    return partitioned.withColumn(index_col, F.col("_serial") + offset).drop(
        "_range", "_serial"
    )
