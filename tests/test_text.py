import random

import pytest
import regex

from nearsay.functions.text import ascii_tokens, phrase_tokens, tokens
from nearsay.functions.word_boundaries import WORD_PATTERN
from tests.support import create_df


def tokenize(spark, tokenizer, texts):
    df = create_df(spark, enumerate(texts), "n int, text string").select(
        "n", tokenizer("text")
    )
    return [row_tokens for _, row_tokens in sorted(df.collect())]


def words(text):
    return tokens(text, WORD_PATTERN)


EXAMPLES = {
    tokens: {
        "My CAR's #Fast @bob e-mail new_york": "my car's fast bob e mail new_york",
        "3.14 1,000 U.S.A. http://t.co/Ab1 café don’t": "3.14 1 000 u.s.a http t.co ab1 café don’t",
        "ΟΔΟΣ cafe\u0301s a..b 🔥": "οδος cafe s a b",
    },
    phrase_tokens: {"New_York _a__b": "new york a b"},
    ascii_tokens: {
        "John's café-bar isn't O'Shea's #1!": "john caf bar isn't ohea 1",
        "'sup 's ''ss": "up 's",
        "it’s a\u00a0b x'és \u212a\u0130": "its ab x ki",
    },
    words: {
        "1,000.5 x.1 a:b 3:15 Can’t": "1,000.5 x 1 a:b 3 15 can’t",
        "cafe\u0301s नमस्ते co\u00adop": "cafe\u0301s नमस्ते co\u00adop",
        "東京タワーへ ภาษาไทย 한국어": "東 京 タワー へ ภาษาไทย 한국어",
        '_a_1 ___ 👍🏽 צה"ל': '_a_1 צה"ל',
    },
}


@pytest.mark.parametrize("tokenizer", EXAMPLES)
def test_tokenizer_returns_expected_tokens(spark, tokenizer):
    examples = {None: "", "": "", " \t\n": "", **EXAMPLES[tokenizer]}
    assert tokenize(spark, tokenizer, examples) == [
        expected.split() for expected in examples.values()
    ]


@pytest.mark.parametrize("tokenizer", [tokens, words])
def test_very_long_token_is_not_split(spark, tokenizer):
    token = ".".join(["a1b"] * 50_000)
    assert tokenize(spark, tokenizer, [f"{token} end"]) == [[token, "end"]]


def test_word_pattern_matches_unicode_boundary_rules_on_random_text(spark):
    rng = random.Random(0)
    alphabet = "aabéя한𝒳א12٣__''’.:,;\"- \nカーひ字\u0301\u200d\u200b🔥"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]
    for text, actual in zip(texts, tokenize(spark, words, texts)):
        assert actual == segment_with_reference_rules(text), repr(text)


WORD_BREAK_CODES = {
    "A": "ALetter",
    "H": "Hebrew_Letter",
    "N": "Numeric",
    "K": "Katakana",
    "_": "ExtendNumLet",
    ":": "MidLetter",
    ",": "MidNum",
    ".": "MidNumLet",
    "'": "Single_Quote",
    "q": "Double_Quote",
}
# Match positions with no word break under Unicode UAX #29 rules WB5 to WB13b, using the codes above.
NO_BREAK = regex.compile(
    r"(?<=[AHN])[AHN] | (?<=[AH])[:.'][AH] | (?<=[AH][:.'])[AH] | (?<=H)' | (?<=H)qH | (?<=Hq)H"
    r"| (?<=N)[,.']N | (?<=N[,.'])N | (?<=K)K | (?<=[AHNK_])_ | (?<=_)[AHNK]",
    regex.VERBOSE,
)


def segment_with_reference_rules(text):
    def get_word_break_code(cluster):
        matching_codes = (
            c
            for c, name in WORD_BREAK_CODES.items()
            if regex.match(rf"\p{{WB={name}}}", cluster)
        )
        return next(matching_codes, "?")

    clusters = regex.findall(r"(?s).[\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}]*", text)
    codes = "".join(map(get_word_break_code, clusters))
    segments = []
    for position, cluster in enumerate(clusters):
        segments.append(
            segments.pop() + cluster if NO_BREAK.match(codes, position) else cluster
        )
    return [segment for segment in segments if regex.search(r"[\p{L}\p{Nd}]", segment)]
