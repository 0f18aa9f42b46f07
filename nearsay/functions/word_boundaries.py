"""A token pattern that follows the word boundaries of Unicode Standard Annex #29.

Pass ``WORD_PATTERN`` to any function that accepts a ``pattern``. Unlike the default pattern, it keeps
``1,000`` and letters with combining marks intact, splits ``x.1`` in two, and emits one token per
ideograph or hiragana character. Scripts that need dictionary-based segmentation, such as Thai, produce
one token per run. Segments without a letter or digit, such as emoji, are skipped.

Java has no Word_Break property, so the character classes are defined explicitly, following the annex.
"""

from nearsay.functions.text import TOKEN_PATTERN

_EXTEND = r"[\p{M}\p{Cf}\uFF9E\uFF9F\x{1F3FB}-\x{1F3FF}&&[^\u200B]]"
_KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
_SINGLE_CHAR_WORD = r"[\p{IsIdeographic}\p{IsHiragana}]"
_UNSPACED_SCRIPT_LETTER = (
    r"[\p{L}&&[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}"
    r"\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}\p{IsAhom}]]"
)
_LETTER = rf"[a-z[\p{{IsAlphabetic}}&&[^{_EXTEND}{_KATAKANA}{_SINGLE_CHAR_WORD}{_UNSPACED_SCRIPT_LETTER}]]\u05F3]"
_HEBREW_LETTER = r"[\p{IsHebrew}&&\p{Lo}]"
_DIGIT = r"[\p{Nd}\u066B]"
_CONNECTOR = r"[\p{Pc}\u202F]"

# Punctuation allowed within a token: between two letters, between two digits, or in either position.
_MID_LETTER = r":\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A"
_MID_NUMBER = r",;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B"
_MID_EITHER = r"'.\u2018\u2019\u2024\uFE52\uFF07\uFF0E"


def _run_pattern(char_class: str) -> str:
    return f"{char_class}[{char_class}{_EXTEND}]*+"


def _joined_runs_pattern(char_class: str, joiner: str) -> str:
    return f"{_run_pattern(char_class)}(?:(?:{joiner}){_EXTEND}*+{_run_pattern(char_class)})*+"


_HEBREW_QUOTE = f'"(?<={_HEBREW_LETTER}")(?={_HEBREW_LETTER})'
_HEBREW_APOSTROPHE = f"'(?<={_HEBREW_LETTER}'){_EXTEND}*+"
_LETTERS = _joined_runs_pattern(
    _LETTER, f"[{_MID_LETTER}{_MID_EITHER}]|{_HEBREW_QUOTE}"
)
_NUMBER = _joined_runs_pattern(_DIGIT, f"[{_MID_NUMBER}{_MID_EITHER}]")
_CORE = f"(?:(?:{_LETTERS}|{_NUMBER})++|{_run_pattern(_KATAKANA)})"
_LEADING_CONNECTORS = f"(?:(?<!{_CONNECTOR}){_run_pattern(_CONNECTOR)})?+"
_WORD = f"{_LEADING_CONNECTORS}{_CORE}(?:{_run_pattern(_CONNECTOR)}{_CORE}?+)*+(?:{_HEBREW_APOSTROPHE})?+"

WORD_PATTERN = f"(?! )(?:{_WORD}|{_SINGLE_CHAR_WORD}{_EXTEND}*+|{_run_pattern(_UNSPACED_SCRIPT_LETTER)})"


def token_pattern(unicode_words: bool) -> str:
    """Return the pattern for ``unicode_words``. Jobs that share tables should use the same setting."""
    return WORD_PATTERN if unicode_words else TOKEN_PATTERN
