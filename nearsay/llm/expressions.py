"""Expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUM_CHUNK_SIZE = 256
_TEXT_CHUNK_SIZE = 512


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list of any length. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, so reading it needs no Python worker."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(records, f"array<struct<{schema}>>"))
    )


def unwrap_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns preserved in the ``row`` struct and append ``added_cols``, which win on name clashes."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as zero-based ``[start, end)`` code point offsets.

    ``substring`` scans from the start of the string on every call. Here each span reads only the chunks
    it overlaps, so extracting many spans from a long text takes just one full scan.
    """

    def extract_span(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            (offset / _TEXT_CHUNK_SIZE).cast("int") for offset in (start, end)
        )
        chunk_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substring(chunk_text, start % _TEXT_CHUNK_SIZE + 1, end - start)

    return bind(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_CHUNK_SIZE}}}+"), 0),
        lambda chunks: F.transform(
            spans, lambda span: extract_span(chunks, span["start"], span["end"])
        ),
    )


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array. Per-chunk subtotals speed up long arrays."""

    def sum_slice(values: Column, offset: Column, length: Column | int) -> Column:
        return F.aggregate(
            F.slice(values, offset + 1, length),
            F.lit(0),
            lambda acc, value: acc + value,
        )

    def get_chunk_index(index: Column) -> Column:
        return (index / _SUM_CHUNK_SIZE).cast("int")

    def compute_prefix_sums(values: Column) -> Column:
        chunks = F.sequence(F.lit(0), get_chunk_index(F.size(values)))
        return bind(
            F.transform(
                chunks,
                lambda chunk: sum_slice(
                    values, chunk * _SUM_CHUNK_SIZE, _SUM_CHUNK_SIZE
                ),
            ),
            lambda subtotals: F.transform(
                values,
                lambda _, index: sum_slice(subtotals, F.lit(0), get_chunk_index(index))
                + sum_slice(
                    values,
                    get_chunk_index(index) * _SUM_CHUNK_SIZE,
                    index % _SUM_CHUNK_SIZE + 1,
                ),
            ),
        )

    return bind(numbers, compute_prefix_sums)
