"""Raw input validation, using the same parsers as the other jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay import layouts
from nearsay.operators import lines
from nearsay.operators.statuses import decode
from nearsay.sources.store import Table

PARSERS = {
    "status_messages": partial(decode, fields=()),
    "query_messages": lines.parse_query_messages,
    "synonym_lines": lines.parse_synonym_lines,
    "keyed_lines": lines.parse_keyed_lines,
}

_log = logging.getLogger(__name__)


def validate_inputs(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    quarantine_path: str,
    counts_path: str,
) -> Table:
    """Quarantine invalid records, then write and log the accepted and rejected counts for each input."""
    rejected_dfs = (
        lines.rejected(PARSERS[name](df), name) for name, df in inputs.items()
    )
    table = layouts.QUARANTINE.at(spark, quarantine_path).replace(
        reduce(DataFrame.union, rejected_dfs)
    )

    count_dfs = (
        df.select(F.lit(name).alias("source_table"), F.count("*").alias("records"))
        for name, df in inputs.items()
    )
    report = (
        reduce(DataFrame.union, count_dfs)
        .join(table.read().groupBy("source_table").count(), "source_table", "left")
        .fillna(0)
        .selectExpr("source_table", "records - count AS accepted", "count AS rejected")
    )
    for row in (
        layouts.INPUT_COUNTS.at(spark, counts_path)
        .replace(report)
        .read()
        .take(len(inputs))
    ):
        _log.info(
            "%s: %d accepted, %d rejected", row.source_table, row.accepted, row.rejected
        )
    return table
