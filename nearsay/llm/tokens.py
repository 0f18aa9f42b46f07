"""Tokenize batches of texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from nearsay.llm.batches import lengths_to_offsets, pack, pack_ids, split_words, unpack
from nearsay.llm.corpus import configure_session
from nearsay.llm.word_memo import WordCache

# Plain words contain only lowercase Latin letters and need no normalization or splitting. Cased or
# punctuated words reduce to plain words after lowercasing and splitting off trailing punctuation.
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
_CASED_OR_PUNCTUATED_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*$"
_PROBE_TEXT = "  The ÉCOLE's  café,\tcafé... x.y 12ab\r\n\nStraße! naïve? <b>ΟΔΟΣ</b> end; 漢字 🙂 "
_WORDS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file (a few megabytes) so that executors don't need access to its path."""
    configure_session(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, whose word cache is shared across tasks."""
    return TextEncoder(definition)


class TextEncoder:
    """Produces the same ids as ``tokenizers`` without special tokens, caching the result for each word.

    Caching requires a tokenizer that lowercases, discards whitespace and uses an end-of-word suffix.
    Other tokenizers fall back to encoding full texts, which is several times slower.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._memo = None
        if word_suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
            self._ends_word = np.array(
                [(token or "").endswith(word_suffix) for token in tokens]
            )
            self._bare = Tokenizer(self._tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            self._memo = WordCache(self._encode_words)
            probe = pa.array([_PROBE_TEXT])
            if not self._memo.encode(*split_words(probe)).equals(
                self._encode_whole(probe)
            ):
                self._memo = None

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids, with ``end_id`` appended to each text."""
        if self._memo:
            self._memo.make_room()
            offsets, ids = unpack(self._memo.encode(*split_words(texts)))
        else:
            offsets, ids = unpack(self._encode_whole(texts))
        return lengths_to_offsets(np.diff(offsets) + 1), np.insert(
            ids.to_numpy(), offsets[1:], end_id
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain, is_normalizable = (
            pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
            for pattern in (_PLAIN_WORD, _CASED_OR_PUNCTUATED_WORD)
        )
        groups = [
            np.flatnonzero(mask)
            for mask in (is_plain, is_normalizable & ~is_plain, ~is_normalizable)
        ]
        encoders = (self._encode_plain, self._encode_dressed, self._encode_whole)
        encoded = pa.concat_arrays(
            [encoder(words.take(indices)) for encoder, indices in zip(encoders, groups)]
        )
        return encoded.take(np.argsort(np.concatenate(groups)))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        chunks = pack(
            np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words)), words
        )
        ids = (
            _encode_batch(self._bare, pc.binary_join(chunks, " ")).flatten().to_numpy()
        )
        return pack(np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids)

    def _encode_dressed(self, words: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), "[.,;:!?]+", r" \0"
        )
        return self._memo.encode(*split_words(normalized))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return _encode_batch(self._tokenizer, texts)


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pack_ids([encoding.ids for encoding in encodings])
