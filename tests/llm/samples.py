"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names of columns that the operators create, used to test for name collisions.
CLASHING_COLUMNS = (
    "row score secrets licenses passed host path rule verdict domain id size offset sequence_id group count"
    " bucket toxic original sketch rank kept _key_hash"
).split()


def generate_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  WORDS",
    "Ünḯcode İstanbul ΟΔΟΣ J̌ 漢字 🙂👩‍💻 \x00\x1c   ▁piece �",
    "it's 3.14, isn't it?! <|endoftext|> <s> Café, CAFÉ. Straße;",
    "x" * 5000 + " " * 300 + "=" * 200,
    generate_random_text(0, 40_000),
    "the same text twice",
    "the same text twice",
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_df(spark, rows, "doc_id bigint, text string")
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
