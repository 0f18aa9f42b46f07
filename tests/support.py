"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearsay.sources.schemas import INPUT_TABLES

START_TIME = datetime(2024, 5, 6, tzinfo=UTC)

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_file(path: Path, rows: Iterable[Sequence | dict], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_inputs(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        write_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def status_json(
    status_id: int, text: str | None, lang: str | None = "en", **fields: object
) -> str:
    return json.dumps({"id": status_id, "text": text, "lang": lang, **fields})


def normalize_rows(vectors: Iterable[Sequence[float]]) -> np.ndarray:
    matrix = np.array(list(vectors), dtype=np.float32).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by their values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        ordered_values = sorted(
            row, key=lambda value: value is None or isinstance(value, float)
        )
        return [
            repr(v.timestamp() if isinstance(v, datetime) else v)
            for v in ordered_values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
        assert len(got) == len(wanted)
    assert len(actual) == len(expected)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_equals_sql(result: DataFrame, statement: str, data_dir: str | Path) -> None:
    expected = run_sql(statement, data_dir)
    assert expected.num_rows, "the tables give this query nothing to do"
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
