"""Jobs for inspecting and compacting any stored table by layout name, such as ``registry``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from nearsay import layouts
from nearsay.sources.store import Layout, Table

_log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, layout: str, path: str, where: str = "true"
) -> DataFrame:
    """Read a table's current rows with an optional filter, e.g. a subscriber's feed or a term's postings."""
    return _open_table(spark, layout, path).read().filter(where)


def compact_table(spark: SparkSession, layout: str, path: str) -> Table:
    """Compact a table into one directory and log the obsolete paths. Requires no concurrent writers."""
    table = _open_table(spark, layout, path).compact()
    for obsolete_path in table.superseded():
        _log.info("no longer read: %s", obsolete_path)
    return table


def _open_table(spark: SparkSession, layout: str, path: str) -> Table:
    layouts_by_name = {
        name.lower(): value
        for name, value in vars(layouts).items()
        if isinstance(value, Layout)
    }
    if layout not in layouts_by_name:
        raise ValueError(
            f"unknown layout {layout!r}; choose from {', '.join(sorted(layouts_by_name))}"
        )
    return layouts_by_name[layout].at(spark, path).require()
