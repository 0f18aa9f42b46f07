"""Double-precision vector algebra over array columns. Arguments are column names.

Expressions are unrolled over ``width`` components so that Spark can generate code for them. The
higher-order functions ``aggregate`` and ``zip_with`` are interpreted, which is several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round scores before comparing them so that ties don't depend on floating-point summation order.
SCORE_DECIMALS = 6

# Whole-stage codegen would inline all components into one method too large to JIT-compile. Adding a
# lambda excludes the operator from whole-stage codegen, so its code is split into smaller methods.
_LAMBDA_ZERO_EXPR = "aggregate(array(0D), 0D, (sum, x) -> sum + x)"


def is_nonzero(vector: str) -> Column:
    """Return whether the vector has a nonzero component, which cosine similarity requires."""
    return F.expr(f"array_max({vector}) > 0 OR array_min({vector}) < 0")


def is_finite(vector: str) -> Column:
    """Return whether every component is finite (not null, NaN or infinite)."""
    return F.expr(f"forall({vector}, x -> coalesce(abs(x) < double('inf'), false))")


def dot(left: str, right: str, width: int) -> Column:
    products = [f"double({left}[{i}]) * {right}[{i}]" for i in range(width)]
    return F.expr(_balanced_sum_sql([*products, _LAMBDA_ZERO_EXPR]))


def l2_norm(vector: str, width: int) -> Column:
    return F.sqrt(dot(vector, vector, width))


def cosine(left: str, right: str, norm_product: str, width: int) -> Column:
    """Return the rounded cosine similarity, or null if the product of the L2 norms is zero."""
    return F.round(
        F.try_divide(dot(left, right, width), F.expr(norm_product)), SCORE_DECIMALS
    )


def divide_by_scalar(vector: str, divisor: str, width: int) -> Column:
    first, *rest = (f"{vector}[{i}] / {divisor}" for i in range(width))
    return _array_expr([f"{first} + {_LAMBDA_ZERO_EXPR}", *rest])


def vector_sum(vector: str, weight: str, width: int) -> Column:
    """Aggregate a group's vectors into a weighted sum, with map-side partial aggregation."""
    return _array_expr([f"sum({vector}[{i}] * {weight})" for i in range(width)])


def _array_expr(components: list[str]) -> Column:
    return F.expr(f"array({', '.join(components)})")


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
