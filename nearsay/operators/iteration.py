"""Iterative message passing over a static graph."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.session import clone_session
from nearsay.sources.scratch import cached, materialize, materialize_as_table

WORDS_PER_BAND = 500_000

_PASSES_PER_CHECKPOINT = 5


def propagate_values(
    edges: DataFrame,
    values: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    passes: int,
) -> DataFrame:
    """Propagate each word's values along its edges and aggregate them, for ``passes`` iterations.

    ``values`` has one row per ``word``. An edge leads from a ``source`` to a ``word``.
    ``aggregate_messages`` receives the edges with ``source`` replaced by that source's values, and
    returns the next values, one row per word.

    Edges use 2D partitioning: they are shuffled only once, into a grid with a row per hash bucket of
    words and a column per hash bucket of sources. An iteration replicates each value to the partitions
    of one column and aggregates it from those of one row, so it shuffles a few values per word
    regardless of the edge count. A task holds the values of two buckets, and a high-degree word's
    edges are spread across its row or column.
    """
    # Partitions will be balanced, so all iterations can share one plan and one compiled class.
    caller_session = edges.sparkSession
    fixed_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    spark = clone_session(caller_session, fixed_plan_conf)
    edges = materialize_as_table(edges, spark)
    values = materialize_as_table(values, spark)
    num_words = max(
        edges.select(
            F.approx_count_distinct("word"), F.approx_count_distinct("source")
        ).first()
    )
    num_cores = spark.sparkContext.defaultParallelism
    min_buckets = math.ceil(num_words / WORDS_PER_BAND)
    num_grid_rows = max(min_buckets, math.isqrt(num_cores))
    num_grid_cols = max(min_buckets, math.ceil(num_cores / num_grid_rows))
    num_partitions = num_grid_rows * num_grid_cols
    spark.conf.set("spark.sql.shuffle.partitions", num_partitions)

    grid_col = F.pmod(F.hash("source"), num_grid_cols)
    edges = edges.withColumn(
        "part",
        F.pmod(F.xxhash64("word"), num_grid_rows).cast("int") * num_grid_cols
        + grid_col,
    )
    target_partitions = F.explode(
        F.sequence(grid_col, F.lit(num_partitions - 1), F.lit(num_grid_cols))
    )

    with cached(edges.repartitionById(num_partitions, "part")) as partitioned_edges:
        for iteration in range(passes):
            if iteration and iteration % _PASSES_PER_CHECKPOINT == 0:
                values = materialize(values)
            replicated = values.withColumnRenamed("word", "source").withColumn(
                "part", target_partitions
            )
            replicated = replicated.repartitionById(num_partitions, "part").hint(
                "shuffle_hash"
            )
            values = aggregate_messages(
                partitioned_edges.join(replicated, ["part", "source"]).drop(
                    "source", "part"
                )
            )
        return materialize_as_table(values, caller_session)
