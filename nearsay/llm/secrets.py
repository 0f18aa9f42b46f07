"""Finding and removing credentials in texts, with built-in functions alone.

A rule's pattern is tried only on the documents that the trigram index lets through. A rule without
mandatory trigrams, such as a run of hexadecimal digits, is tried on all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.corpus import join_with_auto_broadcast
from nearsay.llm.expressions import bind, cumulative_sums, substrings, unwrap_row
from nearsay.llm.trigram_index import find_candidates, is_bit_set, trigram_postings
from nearsay.llm.trigram_query import ANY_TEXT, trigram_query
from nearsay.sources.scratch import materialize_as_table

_RANKED_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the leftmost, non-overlapping matches of a Java pattern.

    A match is dropped if its ``group`` has fewer than ``least_length`` characters. The pattern must
    not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of some widespread keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add the ``secrets`` of each whole ``text``: a ``kind``, ``start`` and ``end`` per match.

    Places count code points from 0, and ends are exclusive. Spans are in the order of their starts,
    then of the rules; those of different kinds may overlap. ``postings`` is a stored index of the same
    documents. Without it, the postings that the rules need are built on the way.

    Every row comes back, repeated ones too, with its other columns; an earlier ``secrets`` is
    replaced. A null or empty text has no secrets. A row without a ``doc_id`` can't be looked up in
    the index, and is scanned with all rules. An empty table gives an empty one.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = trigram_postings(documents) if postings is None else postings
    marks = materialize_as_table(find_candidates(postings, queries))
    marked = join_with_auto_broadcast(
        documents.select("doc_id", F.struct("*").alias("row")),
        marks,
        ["doc_id"],
        "left",
    )

    nothing = F.array().cast(_RANKED_SPANS_SCHEMA)
    found = [nothing]
    for rank, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = (
            F.lit(query == ANY_TEXT)
            | F.isnull("doc_id")
            | is_bit_set(F.col("passed"), rank)
        )
        found.append(
            F.coalesce(
                F.when(is_candidate, _find_rule_spans(F.col("row.text"), rule, rank)),
                nothing,
            )
        )
    secrets = F.transform(
        F.sort_array(F.concat(*found)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return unwrap_row(marked.withColumn("secrets", secrets), "secrets")


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """The same rows and columns, with a placeholder for each secret, or run of overlapping secrets.

    A text without secrets stays as it is, null included. ``n_chars``, if there is such a column, is
    brought up to date where the text has changed.
    """
    scanned = find_secrets(
        documents.select("doc_id", "text", F.struct("*").alias("original")), rules
    )
    text, secrets = F.col("text"), F.col("secrets")
    redacted = F.when(
        F.size(secrets) > 0,
        F.array_join(_text_outside_spans(text, secrets), placeholder),
    )
    cleaned = scanned.select("original", redacted.alias("text"))
    columns = {name: F.col("original")[name] for name in documents.columns}
    columns["text"] = F.coalesce(text, columns["text"])
    if "n_chars" in columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return cleaned.select(*(value.alias(name) for name, value in columns.items()))


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """The stretches of a text before, between and after spans that are in the order of their starts.

    However the spans overlap, the text is bare from the n-th least end to the start after the n-th.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return substrings(text, F.filter(gaps, lambda gap: gap["start"] <= gap["end"]))


def _find_rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The spans of one rule, or null. The lengths of the matches and of what parts them give the places."""

    def located(matches: Column) -> Column:
        before = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = cumulative_sums(
            F.zip_with(
                before, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                end - F.length(match), F.lit(rank), end, F.lit(rule.kind)
            ),
        )
        long_enough = F.zip_with(
            spans.cast(_RANKED_SPANS_SCHEMA),
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
            lambda span, value: F.when(F.length(value) >= rule.least_length, span),
        )
        return F.when(
            F.size(matches) > 0, F.filter(long_enough, lambda span: span.isNotNull())
        )

    return bind(F.regexp_extract_all(text, F.lit(rule.pattern), 0), located)
