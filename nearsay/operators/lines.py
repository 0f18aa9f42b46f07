"""Parsers for delimited input: ``query_id:body``, ``word;syn1,syn2``, ``key:text`` and word vectors.

Each parser keeps every row and adds a rejection ``reason``, which is null for valid rows. Fields are
not trimmed, so whitespace is significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import ascii_tokens
from nearsay.functions.vectors import is_finite


def parse_query_messages(messages: DataFrame) -> DataFrame:
    """Add ``query_id`` and ``body``, the first two colon-separated fields of ``payload``."""
    parsed = messages.selectExpr(
        "*",
        "split_part(payload, ':', 1) AS query_id",
        "split_part(payload, ':', 2) AS body",
    )
    reason = (
        _delimiter_error("payload", ":")
        .when(F.col("query_id") == "", "empty_key")
        .when(F.col("body") == "", "empty_body")
    )
    return parsed.withColumn("reason", reason)


def parse_synonym_lines(lines: DataFrame) -> DataFrame:
    """Add the lowercased ``word`` of each ``line`` and its distinct, non-empty ``synonyms``."""
    word, raw_synonyms = _split_once(F.lower("line"), ";")
    synonyms = F.array_distinct(F.array_remove(F.split(raw_synonyms, ","), ""))
    reason = (
        _delimiter_error("line", ";")
        .when(F.col("line").startswith(";"), "empty_key")
        .when(F.col("line").rlike(r"\A[^;]*+;,*+\z"), "empty_body")
    )
    return lines.withColumns({"word": word, "synonyms": synonyms, "reason": reason})


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` at the first colon into ``line_key`` and the ASCII ``tokens`` of the rest."""
    key, text = _split_once(F.col("line"), ":")
    return lines.withColumns(
        {
            "line_key": key,
            "tokens": ascii_tokens(text),
            "reason": _delimiter_error("line", ":"),
        }
    )


def parse_vector_lines(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse each space-separated ``line`` into a ``word`` and its float ``vector``."""
    word, raw_vector = _split_once(F.rtrim("line"), " ")
    parsed = lines.withColumns(
        {"word": word, "vector": F.split(raw_vector, " ").try_cast("array<float>")}
    )
    reason = (
        _delimiter_error("line", " ")
        .when(F.col("word") == "", "empty_key")
        .when((F.array_size("vector") == dimension) & is_finite("vector"), None)
        .otherwise("bad_vector")
    )
    return parsed.withColumn("reason", reason)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reason`` column."""
    return parsed.filter("reason IS NULL").drop("reason")


def rejected(parsed: DataFrame, source_table: str) -> DataFrame:
    """Return the invalid messages or lines in the quarantine table's schema."""
    id_col, text_col = (
        ("seq", "payload") if "payload" in parsed.columns else ("line_id", "line")
    )
    return parsed.filter("reason IS NOT NULL").select(
        F.lit(source_table).alias("source_table"),
        F.col(id_col).alias("record_id"),
        "reason",
        F.col(text_col).alias("raw_text"),
        F.expr("file" if "file" in parsed.columns else "string(NULL) AS file"),
    )


def _split_once(text: Column, delimiter: str) -> tuple[Column, Column]:
    parts = F.split(text, delimiter, 2)
    return F.get(parts, 0), F.get(parts, 1)


def _delimiter_error(text_col: str, delimiter: str) -> Column:
    is_empty = F.expr(f"{text_col} IS NULL OR {text_col} = ''")
    return F.when(is_empty, "empty").when(
        ~F.col(text_col).contains(delimiter), "no_delimiter"
    )
