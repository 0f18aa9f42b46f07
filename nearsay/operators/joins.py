"""Equi-joins that stay parallel when join keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from nearsay.sources.scratch import materialize

DIMENSION_ROWS_PER_SHARD = 256
# Caps the broadcast table of shard counts at 1.6 MB. A key left out of it has less than
# 1/100,000 of the dimension rows, and is joined without salting.
MAX_SHARDED_KEYS = 100_000

# Time bins (cells) are 2^20 microseconds (about a second) wide, or that times a power of 2^4.
_FINEST_CELL_BITS = 20
_CELL_BITS_STEP = 4


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the hot keys of ``left``.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and no later
    step relies on the join's partitioning. An aggregate on the join key, before or after, breaks
    that. Adding the key's hash to the join keys gives the join its own shuffles. Spark can still
    broadcast a side that turns out to be small.
    """
    key_hash = F.xxhash64(*on)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def filter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``filter_keys``, broadcasting the keys if they fit to avoid shuffling ``rows``."""
    distinct_keys = materialize(filter_keys.select(*on).distinct())
    if fits_broadcast(distinct_keys):
        return rows.join(F.broadcast(distinct_keys), list(on), "left_semi")
    return skew_join(rows, distinct_keys, on, "left_semi")


def replicate_to_partitions(
    table: DataFrame, required_keys: DataFrame, on: Sequence[str], num_partitions: int
) -> DataFrame:
    """Replicate each row of ``table`` once to every ``part`` that has its key in ``required_keys``.

    Rows partitioned by ``repartitionById(num_partitions, "part")`` can join the result on ``part`` and
    the key without a shuffle. A wide value, such as a vector, is then shuffled once per partition
    rather than once per row.
    """
    replicated = (
        required_keys.select("part", *on).distinct().join(table.hint("merge"), list(on))
    )
    return replicated.repartitionById(num_partitions, "part").hint("shuffle_hash")


def fan_out_join(rows: DataFrame, listeners: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each row to all ``listeners`` with its key, e.g. tokens to queries or matches to followers.

    The dimension side, ``listeners``, is broadcast if its measured size fits the session's broadcast
    threshold. Otherwise both sides are shuffled. A key with high fan-out can then produce far more
    rows than it reads, which AQE does not detect, so its dimension rows are salted into shards and
    its ``rows`` are replicated to each shard. Hot keys in ``rows`` are split by AQE.
    """
    return choose_fan_out_strategy(listeners)(rows, listeners, on)


def choose_fan_out_strategy(
    listeners: DataFrame,
) -> Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]:
    """Choose the :func:`fan_out_join` strategy, so that repeated joins measure ``listeners`` only once."""
    return _broadcast_join if fits_broadcast(listeners) else _sharded_join


def _broadcast_join(
    rows: DataFrame, listeners: DataFrame, on: Sequence[str]
) -> DataFrame:
    return rows.join(F.broadcast(listeners), list(on))


def _sharded_join(
    rows: DataFrame, listeners: DataFrame, on: Sequence[str]
) -> DataFrame:
    key_hash = F.xxhash64(*on).alias("_key_hash")
    shard_counts = listeners.groupBy(key_hash).agg(
        F.ceil(F.count("*") / DIMENSION_ROWS_PER_SHARD).alias("_shards")
    )
    if fits_broadcast(shard_counts):
        # With every key broadcast, an inner join also drops unmatched rows before the shuffle.
        how = "inner"
    else:
        shard_counts = (
            shard_counts.filter("_shards > 1")
            .orderBy(F.desc("_shards"), "_key_hash")
            .limit(MAX_SHARDED_KEYS)
        )
        how = "left"

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        with_counts = df.select("*", key_hash).join(
            F.broadcast(shard_counts), "_key_hash", how
        )
        return with_counts.select(*df.columns, shard.alias("_shard"))

    num_shards = F.coalesce("_shards", F.lit(1))
    replicated_rows = with_shard(rows, F.explode(F.sequence(F.lit(0), num_shards - 1)))
    salted_dimension = with_shard(
        listeners, F.pmod(F.xxhash64(*listeners.columns), num_shards)
    )
    return replicated_rows.join(salted_dimension, [*on, "_shard"]).drop("_shard")


def interval_join(
    rows: DataFrame, intervals: DataFrame, on: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Join rows to intervals with the same key where ``valid_from <= timestamp_col < valid_to``.

    A null ``valid_to`` is open-ended. Joining on the key alone would compare every row of a hot key
    with all of that key's intervals. Instead, each interval is assigned to the few time bins it
    overlaps, at a resolution no coarser than its own length, and a row probes one bin per resolution
    that its key uses. The cost then scales with the output size.
    """
    return prepare_interval_join(intervals, on, timestamp_col)(rows)


def prepare_interval_join(
    intervals: DataFrame, on: Sequence[str], timestamp_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Prepare the interval side of :func:`interval_join` and return a function that joins rows to it.

    Preparation needs only the intervals, so it can run in advance or concurrently with other work.
    """
    intervals = materialize(
        intervals.filter("valid_to IS NULL OR valid_to > valid_from").selectExpr(
            "*",
            f"""if(valid_to IS NULL, 63, greatest({_FINEST_CELL_BITS}, {_CELL_BITS_STEP} * int(
                log2(unix_micros(valid_to) - unix_micros(valid_from)) / {_CELL_BITS_STEP}
            ))) AS _cell_bits""",
        )
    )
    binned_intervals = intervals.selectExpr(
        "*",
        """explode(sequence(
            shiftright(unix_micros(valid_from), _cell_bits),
            coalesce(shiftright(unix_micros(valid_to) - 1, _cell_bits), 0)
        )) AS _cell""",
    )
    join_fn = choose_fan_out_strategy(binned_intervals)

    def join_intervals(rows: DataFrame) -> DataFrame:
        probes = join_fn(
            rows, intervals.select(*on, "_cell_bits").distinct(), on
        ).selectExpr(
            "*", f"shiftright(unix_micros({timestamp_col}), _cell_bits) AS _cell"
        )
        return (
            join_fn(probes, binned_intervals, [*on, "_cell_bits", "_cell"])
            .filter(
                f"valid_from <= {timestamp_col} AND (valid_to IS NULL OR {timestamp_col} < valid_to)"
            )
            .drop("_cell_bits", "_cell", "valid_from", "valid_to")
        )

    return join_intervals


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the exact, uncompressed size of ``rows`` is within the broadcast threshold.

    The optimizer's size estimate is unreliable here because it does not account for exploded arrays.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    if threshold <= 0:
        return False
    row_size_sql = " + ".join(["8L", *map(_field_size_sql, rows.schema)])
    return rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0] <= threshold


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    raise TypeError(f"cannot measure the nested column {field.name}")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit_prefix = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t"].index(unit_prefix)
