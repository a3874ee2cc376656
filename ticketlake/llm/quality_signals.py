"""Heuristic labelling functions and hashed text features for the quality classifier."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticketlake.llm.arrays import segment_sums
from ticketlake.llm.linear import Features
from ticketlake.llm.words import TokenizedTexts, mix64

ABSTAIN, BAD, GOOD = range(3)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for with as was on be by at this are from or an "
    "der die das und den von zu mit ist des sich nicht auf ein eine dem "
    "le la les de et un une du en est que pour dans au par sur "
    "el los las y del por con una para es al se"
)

# A word's shape is a bitmask with one flag per character class it contains, plus DOUBLED if it ends in a
# repeated punctuation mark or symbol, and ECHO if it repeats the previous word.
LOWER, UPPER, WIDE, DIGIT, PUNCTUATION, SYMBOL, DOUBLED, ECHO = (
    np.uint8(1 << bit) for bit in range(8)
)
_WORD_BUCKET_BITS = 12
# Shape and repetition features generalise to unseen words, so they are regularised less than word features.
_FORM_SCALE = 8


def _classify_character(character: bytes) -> int:
    cases = (
        (not character.isascii(), WIDE),
        (character.isspace(), 0),
        (character.islower(), LOWER),
        (character.isupper(), UPPER),
        (character.isdigit(), DIGIT),
        (character in b".,;:!?'\"()-", PUNCTUATION),
    )
    return next((flag for matches, flag in cases if matches), SYMBOL)


_CHARACTER_KINDS = bytes(_classify_character(bytes([value])) for value in range(256))
_STOP_WORD_HASHES = np.unique(TokenizedTexts(pa.array([STOP_WORDS])).hashes)


class TextSignals:
    """Statistics for a batch of texts, shared by the labellers and feature extraction."""

    def __init__(self, texts: pa.Array):
        self._words = words = TokenizedTexts(texts)
        self.counts = words.counts
        data, flags = (
            np.frombuffer(buf, np.uint8)
            for buf in (words.data, words.data.translate(_CHARACTER_KINDS))
        )
        last_index = words.ends - 1
        is_doubled = (data[last_index] == data[last_index - 1]) & (
            flags[last_index] >= PUNCTUATION
        )
        repeats_previous = words.hashes == np.roll(words.hashes, 1)
        repeats_previous[words.offsets[:-1][self.counts > 0]] = False
        self._shapes = (
            np.bitwise_or.reduceat(flags, words.starts)
            | is_doubled * DOUBLED
            | repeats_previous * ECHO
        )
        self._vocabulary = Features.counted(words.hashes, words.offsets)
        self._phrases = Features.counted(*words.ngrams(3))
        self._per_word = 1 / np.maximum(self.counts, 1)

    def shape_share(self, having: int, lacking: int = 0) -> np.ndarray:
        """Return the fraction of words with any shape flag in ``having`` and none in ``lacking``."""
        mask = (self._shapes & having > 0) & (self._shapes & lacking == 0)
        return segment_sums(mask, self._words.offsets) * self._per_word

    def stop_word_share(self) -> np.ndarray:
        hashes = self._words.hashes
        candidates = _STOP_WORD_HASHES[np.searchsorted(_STOP_WORD_HASHES[:-1], hashes)]
        return segment_sums(candidates == hashes, self._words.offsets) * self._per_word

    def top_word_share(self) -> np.ndarray:
        max_counts = np.zeros(len(self.counts), np.float32)
        np.maximum.at(max_counts, self._vocabulary.texts(), self._vocabulary.values)
        return max_counts * self._per_word

    def repeated_phrase_share(self, min_count: int) -> np.ndarray:
        """Return the per-word rate of trigrams that occur at least ``min_count`` times in their text."""
        counts = self._phrases.values
        return (
            segment_sums(counts * (counts >= min_count), self._phrases.offsets)
            * self._per_word
        )

    def features(self) -> list[Features]:
        """Return each text's scaled frequencies of word hash buckets, word shapes and trigram repetition levels."""
        offsets = self._words.offsets
        scale = _FORM_SCALE * self._per_word
        buckets = mix64((self._words.hashes >> (64 - _WORD_BUCKET_BITS)) + (1 << 16))
        shapes = mix64(self._shapes.astype(np.uint64) + (2 << 16))
        trigram_counts = self._phrases.values.astype(np.int64)
        levels = mix64(
            np.repeat(
                np.minimum(np.log2(trigram_counts), 4).astype(np.uint64), trigram_counts
            )
            + (3 << 16)
        )
        trigram_offsets = np.append(0, np.cumsum(trigram_counts))[self._phrases.offsets]
        return [
            Features.counted(buckets, offsets).scaled(self._per_word),
            Features.counted(shapes, offsets).scaled(scale),
            Features.counted(levels, trigram_offsets).scaled(
                _FORM_SCALE / np.diff(trigram_offsets)
            ),
        ]


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds the defect score returned by ``fault``.

    Votes good at or below ``good_up_to`` and bad at or above ``bad_from``. Abstains between the
    thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    fault: Callable[[TextSignals], np.ndarray]
    good_up_to: float
    bad_from: float
    min_words: int = 10

    def vote(self, signals: TextSignals) -> np.ndarray:
        score = self.fault(signals)
        conditions = [
            signals.counts < self.min_words,
            score >= self.bad_from,
            score <= self.good_up_to,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLERS = (
    Labeller("symbols", lambda signals: signals.shape_share(SYMBOL), 0.1, 0.25),
    Labeller("doubled marks", lambda signals: signals.shape_share(DOUBLED), 0.1, 0.25),
    Labeller(
        "words without letters",
        lambda signals: 1 - signals.shape_share(LOWER | UPPER | WIDE),
        0.15,
        0.3,
    ),
    Labeller(
        "shouting", lambda signals: signals.shape_share(UPPER, lacking=LOWER), 0.2, 0.5
    ),
    Labeller(
        "little prose",
        lambda signals: 1 - signals.shape_share(LOWER | WIDE, SYMBOL | DOUBLED),
        0.2,
        0.3,
    ),
    Labeller(
        "no function words",
        lambda signals: 1 - signals.stop_word_share(),
        0.92,
        0.98,
        min_words=50,
    ),
    Labeller("one dominant word", TextSignals.top_word_share, 0.15, 0.3, min_words=25),
    Labeller("stuttering", lambda signals: signals.shape_share(ECHO), 0.15, 0.35),
    Labeller(
        "repeated phrases", lambda signals: signals.repeated_phrase_share(2), 0.4, 0.7
    ),
    Labeller(
        "looping phrases", lambda signals: signals.repeated_phrase_share(4), 0.2, 0.5
    ),
)
