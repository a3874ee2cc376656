"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at the tokenizer's own boundaries and each
worker tokenizes a distinct word once and caches it. The ids match those from tokenizing the whole text.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat
from pathlib import Path
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticketlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_indices,
    slice_by_bytes,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 128
_MEMO_BYTES = 160 << 20
_BYTES_PER_CACHE_ENTRY = 130

# How byte-level vocabularies represent a space and a line feed.
_WORD_START_MARKERS = ("Ġ", "Ċ")
# Covers every kind of split point, to detect tokenizers that merge tokens across them.
_PROBE_TEXT = (
    "It's one of the 12 cafés, e.g. été ici.\n\n  Then \t x,y 한국 말 end.\nU.S. done "
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer to send to tasks, and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file ``name`` from a local ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def highest_id(self) -> int:
        return max(
            self.end_id, Tokenizer.from_str(self.definition).get_vocab_size() - 1
        )


class EncodedBatch(NamedTuple):
    """A tokenized batch. Row i has the token ids ``ids[offsets[i]:offsets[i + 1]]``, including the end id."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


def encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[EncodedBatch]:
    """Tokenize the ``text`` column a few megabytes at a time, treating nulls as empty strings."""
    return _CachingEncoder(vocabulary).encode_batches(batches)


def make_task_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return an equivalent of ``encode_batches`` for use in Spark tasks.

    A Python worker reuses a broadcast value across the tasks of a stage. The encoder is stored in that
    value, so the tokenizer is loaded once per worker and later tasks start with a warm word cache.
    """
    worker_state = spark.sparkContext.broadcast({"definition": vocabulary.definition})
    end_id = vocabulary.end_id

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _CachingEncoder(
                Vocabulary(worker_state.value["definition"], end_id)
            )
        return worker_state.value["encoder"].encode_batches(batches)

    return encode


class _CachingEncoder:
    """An encoder that caches token ids per word. Slot i holds ``_ids[_offsets[i]:_offsets[i + 1]]``."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer threading, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = bytes(
            chr(value) in punctuation and chr(value) not in added_token_chars
            for value in range(256)
        )
        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._is_edge = _word_boundary_mask(tokenizer.get_vocab(), self._suffix)
        self._forget()
        self._by_word = True
        self._by_word = self.encode(pa.array([_PROBE_TEXT]))[0][
            :-1
        ].tolist() == self._tokenize(_PROBE_TEXT)
        self._forget()

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[EncodedBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield EncodedBatch(
                    batch[row_slice], *self.encode(batch["text"][row_slice])
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        split_mask = (
            _safe_split_mask(data, self._marks)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        split_points = np.flatnonzero(split_mask)
        words = (
            to_binary_array(data, split_points).view(pa.string()).dictionary_encode()
        )

        slots = self._slots_of(words.dictionary.to_numpy(zero_copy_only=False))
        starts = self._offsets[slots]
        word_indices = words.indices.to_numpy()
        lengths = (self._offsets[slots + 1] - starts)[word_indices]
        ids = self._ids[segment_indices(starts[word_indices], lengths)]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_points, text_offsets)
        ]
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _slots_of(self, words: np.ndarray) -> np.ndarray:
        if (
            _BYTES_PER_CACHE_ENTRY * len(self._slots) + 2 * self._ids.nbytes
            > _MEMO_BYTES
        ):
            self._forget()
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(slots < 0)
        is_batchable = (
            np.array(
                [
                    word[0] in " \n" and word[1:].isalpha()
                    for word in words[cache_misses]
                ],
                bool,
            )
            & self._by_word
        )
        batched_indices = cache_misses[is_batchable]
        unbatched_indices = cache_misses[~is_batchable]
        word_batches = np.array_split(
            words[batched_indices], len(batched_indices) // _WORDS_PER_CALL + 1
        )
        ids, counts = zip(
            *map(self._tokenize_together, word_batches),
            self._tokenize_apart(words[unbatched_indices])
        )

        new_indices = np.concatenate([batched_indices, unbatched_indices])
        slots[new_indices] = len(self._slots) + np.arange(len(new_indices))
        self._slots.update(zip(words[new_indices], slots[new_indices].tolist()))
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(np.concatenate(counts))
        )
        self._ids = np.concatenate([self._ids, *ids])
        return slots

    def _tokenize_together(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize alphabetic words in one call, or individually unless there is one boundary token per word."""
        ids = np.array(self._tokenize("".join(words)), ID_TYPE)
        boundaries = np.flatnonzero(self._is_edge[ids])
        if len(boundaries) != len(words):
            return self._tokenize_apart(words)
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self._suffix
            else np.diff(boundaries, append=len(ids))
        )

    def _tokenize_apart(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids_per_word = list(map(self._tokenize, words))
        return np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE), np.fromiter(
            map(len, ids_per_word), np.int64
        )

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _word_boundary_mask(ids: dict[str, int], suffix: str | None) -> np.ndarray:
    """Return a mask of the token ids that end a word, or that start one if there is no end-of-word suffix."""
    is_boundary = np.zeros(max(ids.values()) + 1, bool)
    is_boundary[list(ids.values())] = [
        token.endswith(suffix) if suffix else token.startswith(_WORD_START_MARKERS)
        for token in ids
    ]
    return is_boundary


def _safe_split_mask(data: np.ndarray, marks: bytes) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions where the text can safely be split.

    These are a space or line feed after a word, and punctuation flagged in ``marks`` after an ASCII letter.
    """
    size = len(data)
    split_mask = np.zeros(size + 3, bool)
    split_mask[1 : size + 1] = (data > 0x20) & (data < 0x7F)
    # These UTF-8 lead bytes never start a whitespace character.
    split_mask[2 : size + 2] |= (data >= 0xC3) & (data <= 0xDF)
    split_mask[3 : size + 3] |= (data == 0xE0) | (data >= 0xE4) & (data <= 0xEF)
    split_mask[:size] &= (data == ord(" ")) | (data == ord("\n"))
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    split_mask[1:size] |= after_letter & np.frombuffer(
        data[1:].tobytes().translate(marks), bool
    )
    return split_mask[: size + 1]
