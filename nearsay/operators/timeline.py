"""Ordered per-key window operations that stay parallel under data skew.

A window partitioned by key sorts all of that key's events in one task. If any key has more than
``max_rows_per_window`` events, the log is instead range-partitioned into even slices by key and time.
Windows then run within each slice, and a summary row per key and slice carries state across boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.sources.scratch import materialize

MAX_ROWS_PER_WINDOW = 100_000


def collapse_state_runs(
    events: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Collapse each key's events, ordered by ``(sent_at, seq)``, into runs of unchanged state.

    Returns the key and state columns with ``run_no`` (1-based), ``events``, ``valid_from`` and
    ``valid_to``, which is the start of the next run, or null for the last run.
    """
    events = events.select(
        *keys, "sent_at", "seq", F.struct(*state_cols).alias("state")
    )
    if _has_hot_key(events, keys, max_rows_per_window):
        sliced = _assign_range_slices(events, [*keys, "sent_at", "seq"])
        runs = _merge_sliced_runs(_compute_local_runs(sliced, [*keys, "slice"]), keys)
    else:
        runs = _compute_local_runs(events, keys)
    return runs.select(*keys, "run_no", "state.*", "events", "valid_from", "valid_to")


def _compute_local_runs(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy("sent_at", "seq")
    return (
        events.withColumn(
            "changed", ~F.lag("state").over(time_window).eqNullSafe(F.col("state"))
        )
        .withColumn("run_no", F.count_if("changed").over(time_window))
        .groupBy(*keys, "run_no", "state")
        .agg(F.count("*").alias("events"), F.min("sent_at").alias("valid_from"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("run_no")),
        )
    )


def _merge_sliced_runs(sliced_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Renumber each key's runs across slices, merging runs that span a slice boundary."""
    slice_window = Window.partitionBy(*keys).orderBy("slice")
    continues_run = (
        F.lag("last_state").over(slice_window).eqNullSafe(F.col("first_state"))
    )
    slice_offsets = (
        sliced_runs.groupBy(*keys, "slice")
        .agg(
            F.count("*").alias("runs"),
            F.min("valid_from").alias("starts_at"),
            F.min_by("state", "run_no").alias("first_state"),
            F.max_by("state", "run_no").alias("last_state"),
        )
        .withColumn("new_runs", F.col("runs") - continues_run.cast("int"))
        .select(
            *keys,
            "slice",
            (F.sum("new_runs").over(slice_window) - F.col("runs")).alias("runs_before"),
            F.lead("starts_at").over(slice_window).alias("next_slice_at"),
        )
    )
    return (
        sliced_runs.join(slice_offsets, [*keys, "slice"])
        .groupBy(*keys, F.expr("runs_before + run_no").alias("run_no"), "state")
        .agg(
            F.sum("events").alias("events"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_slice_at"), "slice").alias(
                "valid_to"
            ),
        )
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amount_col: str,
    total_col: str,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add ``total_col``: the cumulative sum of ``amount_col`` per key, including the current row.

    Rows must be unique on ``keys`` and ``order_col``.
    """
    if not _has_hot_key(df, keys, max_rows_per_window):
        return df.withColumn(
            total_col,
            F.sum(amount_col).over(Window.partitionBy(*keys).orderBy(order_col)),
        )
    sliced = _assign_range_slices(df, [*keys, order_col])
    slice_keys = [*keys, "slice"]
    cumulative_total = F.sum("in_slice").over(
        Window.partitionBy(*keys).orderBy("slice")
    )
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(amount_col).alias("in_slice"))
        .select(*slice_keys, (cumulative_total - F.col("in_slice")).alias("carried"))
    )
    local_total = F.sum(amount_col).over(
        Window.partitionBy(*slice_keys).orderBy(order_col)
    )
    return sliced.join(slice_offsets, slice_keys).select(
        *df.columns, (F.col("carried") + local_total).alias(total_col)
    )


def _has_hot_key(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    return not df.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty()


def _assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's range partition id as ``slice``, materializing to keep the sampled boundaries stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
