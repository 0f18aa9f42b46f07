"""Derive the trigrams that a text must contain to match a regular expression (Cox 2012).

A query is a single trigram, or an AND or OR of subqueries. It applies to the lowercased text and may
produce false positives but never false negatives. Unsupported syntax adds no constraints.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of alternative strings tracked when expanding part of a pattern.
_MAX_STRINGS = 16

# Syntax that Java and Python parse differently: nested and intersected classes, \v, \0 and some flags.
_JAVA_ONLY = re.compile(r"\[[^\]]*\[|&&|\\[v0]|\(\?[a-zA-Z]*[xuU]")
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
ANY_TEXT = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``ANY_TEXT`` if no trigram is required."""
    if _JAVA_ONLY.search(pattern):
        return ANY_TEXT
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return ANY_TEXT


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_of, query.parts))


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build a query by expanding runs of nodes into small string sets, restarting where expansion fails."""
    constraints, current_run = [], {""}
    for node in _flatten_groups(nodes):
        strings = _expand_node(node)
        if extended_run := _product(current_run, strings):
            current_run = extended_run
            continue
        constraints.append(_any_of_strings(current_run))
        current_run = (
            _product({string[-2:] for string in current_run}, strings)
            or strings
            or {""}
        )
        opcode, value = node
        if opcode is syntax.BRANCH:
            constraints.append(_any_of(map(_build_sequence_query, value[1])))
        elif opcode in _REPEATS:
            min_count, _, subpattern = value
            constraints.append(
                _build_sequence_query(list(subpattern) * min(min_count, 3))
            )
    return _all_of([*constraints, _any_of_strings(current_run)])


def _flatten_groups(nodes: Iterable[tuple]) -> Iterator[tuple]:
    for opcode, value in nodes:
        if opcode is syntax.SUBPATTERN:
            yield from _flatten_groups(value[-1])
        else:
            yield opcode, value


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a node can match, lowercased, or ``None`` unless they form a small ASCII set."""
    opcode, value = node
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE:
        return _union(
            _expand_node((syntax.LITERAL, code))
            for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union(map(_expand_node, value))
    if opcode is syntax.BRANCH:
        return _union(map(_expand_sequence, value[1]))
    if opcode in _REPEATS and value[1] <= _MAX_STRINGS:
        min_count, max_count, subpattern = value
        return _union(
            _expand_sequence(list(subpattern) * count)
            for count in range(min_count, max_count + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for node in _flatten_groups(nodes):
        strings = _product(strings, _expand_node(node))
    return strings


def _product(prefixes: set[str] | None, suffixes: set[str] | None) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    strings = set()
    for alternative in alternatives:
        if alternative is None or len(strings := strings | alternative) > _MAX_STRINGS:
            return None
    return strings


def _any_of_strings(strings: set[str]) -> Query:
    """Build an OR query over the strings, dropping as redundant any string that contains another."""
    minimal_strings = [
        text for text in strings if not any(other in text for other in strings - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = set()
    for query in queries:
        parts |= query.parts if isinstance(query, AllOf) else {query}
    return parts.pop() if len(parts) == 1 else AllOf(frozenset(parts))


def _any_of(queries: Iterable[Query]) -> Query:
    parts = set(queries)
    if ANY_TEXT in parts:
        return ANY_TEXT
    return parts.pop() if len(parts) == 1 else AnyOf(frozenset(parts))
