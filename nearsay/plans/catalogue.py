"""Lookup of predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nearsay.plans import (
    delivery,
    dictionary,
    index,
    ingest,
    insight,
    model,
    registry,
    search,
    streams,
)

QUERY_MODULES = (
    ingest,
    dictionary,
    model,
    registry,
    search,
    insight,
    index,
    delivery,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Every public function defined in ``QUERY_MODULES`` is a query."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
