"""Helpers for inlining small integer arrays as literals in a query plan."""

from __future__ import annotations

from collections.abc import Iterable


def look_up(values: Iterable[int], index: str) -> str:
    """Build a SQL expression that selects the element of ``values`` at the zero-based ``index``."""
    return f"array({', '.join(f'{value}L' for value in values)})[int({index})]"
