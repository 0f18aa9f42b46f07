"""What the toxicity network reads of a text, and how it is fitted to a sample.

Each word is fed in as a learned vector for the word, a learned vector for its character n-grams, and
the word's counts in toxic and in clean training documents. A text is read in overlapping windows, and
is toxic if any of its worst few is. So length neither hides an insult nor adds up to one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearsay.llm import recurrent
from nearsay.llm.batches import (
    code_points,
    hash_strings,
    offsets_of,
    ranges,
    split_words,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_DECIDING_WINDOWS = 4
_HIDDEN = 8
_VECTOR = 8
_COUNT_FEATURES = 3
_GRAM_BITS = 15
_GRAM_SIZES = (3, 5)
_WINDOWS_PER_RUN = 512
_WORDS_PER_RUN = 4096

_BATCH_PER_CLASS = 64
_STEPS_PER_SEARCH = 60
_RATE = 0.008
_VECTOR_RATE = 0.2
_DROPOUT = 0.3


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's words start, and all words: lowercased runs of letters, marks and digits."""
    offsets, words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    return offsets, words.dictionary_encode()


@dataclass(frozen=True)
class Vocabulary:
    """The words of at least ``least_toxic`` toxic documents, by ascending hash.

    ``counts`` has each word's clean and toxic documents, and ``totals`` has those of the whole table.
    """

    hashes: np.ndarray
    counts: np.ndarray
    totals: tuple[int, int]
    least_toxic: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number from 1 and its counts; zeros for an unknown word."""
        hashes = hash_strings(words)
        numbers = np.searchsorted(self.hashes, hashes, side="right")
        is_known = numbers > 0
        is_known[is_known] = self.hashes[numbers[is_known] - 1] == hashes[is_known]
        counts = np.zeros((len(words), 2), np.float32)
        counts[is_known] = self.counts[numbers[is_known] - 1]
        return numbers * is_known, counts

    def features(self, counts: np.ndarray) -> np.ndarray:
        """How much likelier a word makes toxicity, and how many documents that rests on."""
        prior = 2 * (np.array(self.totals) + 1) / (sum(self.totals) + 2)
        evidence = np.log1p(counts / prior.astype(np.float32))
        return (
            np.column_stack([evidence[:, 1] - evidence[:, 0], np.log1p(counts) / 2]) / 2
        )


class Reading:
    """A slice of texts as windows of words. ``windows`` holds -1 where a text has ended."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary) -> None:
        offsets, words = words_of(texts)
        self.numbers, self.counts = vocabulary.look_up(words.dictionary)
        self.gram_offsets, self.grams = _character_grams(words.dictionary)
        lengths = np.diff(offsets)
        self.per_text = (lengths > 0) - (
            -np.maximum(lengths - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        self.owners = owners = np.repeat(np.arange(len(lengths)), self.per_text)
        starts = offsets[owners] + WINDOW_STRIDE * ranges(0, self.per_text)
        places = starts + np.arange(WINDOW_WORDS)[:, None]
        places[places >= offsets[owners + 1]] = -1
        self.windows = np.append(words.indices.to_numpy(), np.int32(-1))[places]

    def worst_windows(self, logits: np.ndarray, most: int = 1) -> np.ndarray:
        """The windows with the highest logits, up to ``most`` of each text."""
        return np.lexsort((-logits, self.owners))[ranges(0, self.per_text) < most]


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    seed: int = 0
    weights: recurrent.Weights = field(init=False)

    def __post_init__(self) -> None:
        random = np.random.default_rng(self.seed)
        self.weights = recurrent.initial_weights(
            2 * _VECTOR + _COUNT_FEATURES, _HIDDEN, random
        )
        self.weights["words"] = np.zeros(
            (len(self.vocabulary.hashes) + 1, _VECTOR), np.float32
        )
        self.weights["grams"] = np.zeros((2**_GRAM_BITS, _VECTOR), np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is to be toxic; 0 if it has no words."""
        reading = Reading(texts, self.vocabulary)
        logits = self._run(self._input_table(reading), reading.windows)
        worst = reading.worst_windows(logits, _DECIDING_WINDOWS)
        all_clean = np.ones(len(texts))
        np.multiply.at(
            all_clean,
            reading.owners[worst],
            recurrent.sigmoid(-logits[worst].astype(float)),
        )
        return 1 - all_clean

    def fit(self, texts: pa.Array, is_toxic: np.ndarray, steps: int) -> None:
        """Learn from texts that the vocabulary has counted. Without both kinds, nothing is toxic.

        A label doesn't say where a text is toxic. So the network learns from the window of each text
        that it finds worst, and these are sought anew as it improves.
        """
        reading = Reading(texts, self.vocabulary)
        is_toxic = is_toxic[reading.per_text > 0]
        if is_toxic.all() or not is_toxic.any():
            self.weights["output_bias"][:] = -np.inf
            return
        random = np.random.default_rng(self.seed)
        optimizer = recurrent.Adam(self.weights)
        classes = [np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)]
        labels = np.repeat([0, 1], _BATCH_PER_CLASS)
        for step in range(steps):
            if step % _STEPS_PER_SEARCH == 0:
                worst = reading.worst_windows(
                    self._held_out_logits(reading, is_toxic, by_counts=step == 0)
                )
            chosen = np.concatenate(
                [random.choice(members, _BATCH_PER_CLASS) for members in classes]
            )
            # Rotating a window keeps its words, but makes it harder to learn by heart.
            windows = np.roll(
                reading.windows[:, worst[chosen]], random.integers(WINDOW_WORDS), axis=0
            )
            slowing = min(1, 2 * (1 - step / steps))
            optimizer.step(
                self._learn(reading, windows, labels, random, slowing), _RATE * slowing
            )
        # Batches were half toxic, which the corpus is not.
        clean, toxic = self.vocabulary.totals
        self.weights["output_bias"] += np.log(toxic / clean)

    def _held_out_logits(
        self, reading: Reading, is_toxic: np.ndarray, by_counts: bool
    ) -> np.ndarray:
        """Rate all windows without their own text's counts; at first, by their worst word alone."""
        labels = np.repeat(is_toxic, reading.per_text[reading.per_text > 0])
        logits = np.empty(len(labels))
        for label in (0, 1):
            table = self._input_table(reading, label)
            windows = reading.windows[:, labels == label]
            rated = (
                table[windows, 2 * _VECTOR].max(axis=0)
                if by_counts
                else self._run(table, windows)
            )
            logits[labels == label] = rated
        return logits

    def _run(self, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.shape[1])
        for first in range(0, len(logits), _WINDOWS_PER_RUN):
            part = slice(first, first + _WINDOWS_PER_RUN)
            words = windows[:, part]
            logits[part] = recurrent.run(
                self.weights, table.take(words, axis=0).mT, words >= 0
            )[0]
        return logits

    def _input_table(
        self, reading: Reading, own_label: int | None = None
    ) -> np.ndarray:
        """The input for each distinct word, and a last row of zeros for padding."""
        words = np.arange(len(reading.numbers))
        table = np.zeros((len(words) + 1, 2 * _VECTOR + _COUNT_FEATURES), np.float32)
        for some in np.split(words, words[_WORDS_PER_RUN::_WORDS_PER_RUN]):
            table[some] = self._inputs(reading, some, own_label)[0]
        return table

    def _inputs(
        self, reading: Reading, words: np.ndarray, own_labels: np.ndarray | int | None
    ) -> tuple[np.ndarray, ...]:
        """The inputs for some words, and the word numbers, n-grams and n-gram counts behind them.

        In training, a word's own document is taken off its counts, or they would give the label away.
        """
        counts = reading.counts[words]
        if own_labels is not None:
            counts = np.maximum(counts - np.eye(2, dtype=np.float32)[own_labels], 0)
        is_known = counts[:, 1] >= self.vocabulary.least_toxic
        numbers = reading.numbers[words] * is_known
        lengths = np.diff(reading.gram_offsets)[words]
        grams = reading.grams[ranges(reading.gram_offsets[words], lengths)]
        summed = np.add.reduceat(
            self.weights["grams"].take(grams, axis=0), offsets_of(lengths)[:-1]
        )
        spelling = summed / np.sqrt(lengths, dtype=np.float32)[:, None]
        evidence = self.vocabulary.features(counts * is_known[:, None])
        return (
            np.hstack([self.weights["words"][numbers], spelling, evidence]),
            numbers,
            grams,
            lengths,
        )

    def _learn(
        self,
        reading: Reading,
        windows: np.ndarray,
        labels: np.ndarray,
        random: np.random.Generator,
        pace: float,
    ) -> recurrent.Weights:
        """Move the vectors of these windows' words by plain descent, and return the other gradients."""
        is_word = windows >= 0
        rows, numbers, grams, lengths = self._inputs(
            reading, windows[is_word], labels[is_word.nonzero()[1]]
        )
        kept = (
            (random.random((len(rows), 2 * _VECTOR)) >= _DROPOUT) / (1 - _DROPOUT)
        ).astype(np.float32)
        rows[:, : 2 * _VECTOR] *= kept
        inputs = np.zeros((*windows.shape, rows.shape[1]), np.float32)
        inputs[is_word] = rows
        logits, backward = recurrent.run(self.weights, inputs.mT, is_word)
        gradients, d_inputs = backward(
            (recurrent.sigmoid(logits) - labels).astype(np.float32) / len(labels)
        )
        moves = -_VECTOR_RATE * pace * d_inputs.mT[is_word][:, : 2 * _VECTOR] * kept
        np.add.at(self.weights["words"], numbers, moves[:, :_VECTOR])
        per_gram = moves[:, _VECTOR:] / np.sqrt(lengths, dtype=np.float32)[:, None]
        for column, values in zip(self.weights["grams"].T, per_gram.T):
            np.add.at(column, grams, np.repeat(values, lengths))
        return gradients


def _character_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's hashed n-grams start, and all of them. Blanks mark the ends of a word."""
    blanks = max(_GRAM_SIZES) - 2
    offsets, characters = code_points(
        pc.binary_join_element_wise(" ", words, " " * blanks, "")
    )
    lengths = np.diff(offsets) - 1 - blanks
    places = ranges(offsets[:-1], lengths)
    characters = characters.view(np.uint32)
    rolling = np.zeros(len(places), np.uint32)
    grams = []
    for size in range(1, max(_GRAM_SIZES) + 1):
        rolling = (rolling + characters[size - 1 :].take(places)) * np.uint32(
            0x9E3779B1
        )
        if size in _GRAM_SIZES:
            grams.append(rolling >> 32 - _GRAM_BITS)
    return offsets_of(lengths * len(_GRAM_SIZES)), np.column_stack(grams).astype(
        np.uint16
    ).reshape(-1)
