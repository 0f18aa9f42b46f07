"""License detection using conditional compression.

A block of text that contains a template compresses much better with that template as its Zstandard
dictionary. Each block around a license keyword is compressed with every template that shares enough words
with it, and the templates are ranked by bytes saved. They are then diffed against the block word by word
in that order, which distinguishes license versions and reports modifications.

The savings from a one-line template are within the noise, so the ranking only sets the evaluation order.
A template is skipped only if it shares too few words with the block to match or to beat the best match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nearsay.llm.corpus import configure_session
from nearsay.llm.license_templates import CUE_PATTERN, TEMPLATES

_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: int, end: int, reduction: double, similarity: double,"
    " changes: array<struct<expected: string, found: string>>>>"
)
_WORD = re.compile(r"(?i:v(?:ersion)?\.?\s*(?=\d))?(\d+(?:\.\d+)*|[^\W\d_]+)")
_SPELLINGS = {"licence": "license", "licenced": "licensed"}

_MARGIN_CHARS = 400


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    reduction: float
    similarity: float
    changes: list[tuple[str, str]]


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = CUE_PATTERN,
    least_similarity: float = 0.85,
) -> DataFrame:
    """Add a ``licenses`` column listing the licenses found anywhere in ``text``, ordered by position.

    Each template is a (license ID, text) pair; ``cues`` is a regex that must match within every template.
    A finding has the ``license``, its ``start`` and exclusive ``end`` in code points, the ``reduction``
    (bytes saved on that span relative to what the template saves on itself), the ``similarity`` (fraction
    of matching words) and the ``changes``. Case, punctuation and line breaks are ignored; numbers must
    match. If several templates match a span, the most matching words wins, with ties broken by template order.

    All rows, including duplicates, and all other columns are preserved; an existing ``licenses`` column
    is replaced. Null or empty text has no findings, and empty input gives empty output.
    """
    configure_session(documents.sparkSession)
    templates, findings_type = tuple(templates), DataType.fromDDL(_FINDINGS_SCHEMA)

    @F.arrow_udf(findings_type)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(templates, cues, least_similarity)
        cue_mask = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
        findings = [
            scanner.scan(texts[index].as_py()) if has_cue else []
            for index, has_cue in enumerate(cue_mask)
        ]
        return pa.array(findings, to_arrow_type(findings_type))

    return documents.withColumn("licenses", scan("text"))


@lru_cache(maxsize=1)
def _get_scanner(
    templates: tuple[tuple[str, str], ...], cues: str, least_similarity: float
) -> LicenseScanner:
    return LicenseScanner(templates, cues, least_similarity)


class LicenseScanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], cues: str, least_similarity: float
    ) -> None:
        self._templates = [
            _Template(license_id, text) for license_id, text in templates
        ]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._least_similarity = least_similarity
        self._unaided = _build_compressor(None)
        self._step = _MARGIN_CHARS + 2 * max(
            (len(text) for _, text in templates), default=0
        )

    def scan(self, text: str) -> list[Finding]:
        findings = []
        pending_blocks = [_words(text, start, end) for start, end in self._blocks(text)]
        while pending_blocks:
            words = pending_blocks.pop()
            if finding := self._best(words):
                findings.append(finding)
                pending_blocks.append(
                    [word for word in words if word.end <= finding.start]
                )
                pending_blocks.append(
                    [word for word in words if word.start >= finding.end]
                )
        # Deduplicate findings, since overlapping blocks can match the same text in full or in part.
        deduplicated = []
        for finding in sorted(
            findings, key=lambda finding: (finding.start, -finding.end)
        ):
            if not deduplicated or finding.start >= deduplicated[-1].end:
                deduplicated.append(finding)
        return deduplicated

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans around cue matches. Long spans are split with overlap so any template fits in one block."""
        spans = []
        for cue in self._cues.finditer(text):
            start = max(0, cue.start() - _MARGIN_CHARS)
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, cue.end() + _MARGIN_CHARS))
        for start, end in spans:
            for block_start in range(
                start, max(start + 1, end - self._step), self._step
            ):
                yield block_start, min(end, block_start + 2 * self._step)

    def _best(self, words: list[_Word]) -> Finding | None:
        word_counts = Counter(word.text for word in words)
        candidates = [
            (template, num_shared, -index)
            for index, template in enumerate(self._templates)
            if (num_shared := template.shared_words(word_counts))
            and num_shared / len(template.words) >= self._least_similarity
        ]
        block = _encode_words(words)
        baseline_size = len(self._unaided.compress(block))
        candidates.sort(
            key=lambda candidate: -candidate[0].reduction(block, baseline_size)
        )
        best_finding, best_score = None, (0.0, 0)
        for template, num_shared, precedence in candidates:
            finding = (num_shared, precedence) > best_score and template.compare(words)
            if finding and finding.similarity >= self._least_similarity:
                num_matched = min(num_shared, finding.similarity * len(template.words))
                if (num_matched, precedence) > best_score:
                    best_finding = finding
                    best_score = (num_matched, precedence)
        return best_finding


class _Word(NamedTuple):
    text: str
    start: int
    end: int


class _Template:
    def __init__(self, license_id: str, text: str) -> None:
        words = _words(text, 0, len(text))
        self.license = license_id
        self.words = [word.text for word in words]
        encoded = _encode_words(words)
        self._counts = Counter(self.words)
        self._aided = _build_compressor(encoded)
        self._unaided = _build_compressor(None)
        baseline_size = len(self._unaided.compress(encoded))
        self._own_saving = max(1, baseline_size - len(self._aided.compress(encoded)))

    def shared_words(self, word_counts: Counter[str]) -> int:
        """Return an upper bound on the matching words in any span of a block with these word counts."""
        return (self._counts & word_counts).total()

    def reduction(self, block: bytes, baseline_size: int) -> float:
        return (baseline_size - len(self._aided.compress(block))) / self._own_saving

    def compare(self, block: list[_Word]) -> Finding | None:
        """Compute a word-level diff between the template and the best-matching span of the block."""
        block_words = [word.text for word in block]
        matcher = SequenceMatcher(None, self.words, block_words, autojunk=False)
        anchor = matcher.find_longest_match()
        max_shift = len(self.words) // 4
        runs = [
            run
            for run in matcher.get_matching_blocks()[:-1]
            if abs((run.b - run.a) - (anchor.b - anchor.a)) <= max_shift
        ]
        if not runs:
            return None
        first, last = runs[0], runs[-1]
        changes = [(self.words[: first.a], [])]
        for run, next_run in pairwise(runs):
            expected = self.words[run.a + run.size : next_run.a]
            changes.append((expected, block_words[run.b + run.size : next_run.b]))
        changes.append((self.words[last.a + last.size :], []))
        if any(word[0].isdigit() for expected, _ in changes for word in expected):
            return None
        num_matched = sum(run.size for run in runs)
        similarity = num_matched / (
            num_matched + sum(max(map(len, change)) for change in changes)
        )
        diffs = [
            (" ".join(expected), " ".join(actual))
            for expected, actual in changes
            if expected or actual
        ]
        span = block[first.b : last.b + last.size]
        encoded = _encode_words(span)
        reduction = self.reduction(encoded, len(self._unaided.compress(encoded)))
        return Finding(
            self.license, span[0].start, span[-1].end, reduction, similarity, diffs
        )


def _words(text: str, start: int, end: int) -> list[_Word]:
    """Tokenize and normalize text so that ``Licence, Version 2.0`` and ``license v2`` give the same words."""
    tokens = (
        (match[1].lower().removesuffix(".0"), match)
        for match in _WORD.finditer(text, start, end)
    )
    return [_Word(_SPELLINGS.get(word, word), *match.span()) for word, match in tokens]


def _encode_words(words: list[_Word]) -> bytes:
    """Encode words as space-separated bytes, padded because Zstandard skips matching in the last input bytes."""
    return f" {' '.join(word.text for word in words)}{' ' * 16}".encode()


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=raw_dict, write_dict_id=False)
