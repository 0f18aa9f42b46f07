"""Search and word model tokenizers. Both process the full text and return an empty array for null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of letters, digits and underscores, optionally joined by single apostrophes or dots.
# Possessive quantifiers allow tokens of any length to match without recursion.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Extract lowercase search tokens in order, without stemming or stop word removal."""
    return F.regexp_extract_all(_lowercase(text), F.lit(pattern), 0)


def phrase_tokens(text: Column | str) -> Column:
    """Extract search tokens, treating underscores as spaces so that ``new_york`` matches ``New York``."""
    return tokens(F.replace(text, F.lit("_"), F.lit(" ")))


def ascii_only(text: Column | str) -> Column:
    """Remove non-ASCII characters without inserting a separator."""
    return F.regexp_replace(text, r"[^\x00-\x7F]+", "")


def ascii_tokens(text: Column | str) -> Column:
    """Extract lowercase ASCII tokens for the word model, removing every ``'s``, even inside a word."""
    cleaned = F.replace(ascii_only(_lowercase(text)), F.lit("'s"), F.lit(""))
    return F.regexp_extract_all(cleaned, F.lit("[a-z0-9']+"), 0)


def _lowercase(text: Column | str) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))
