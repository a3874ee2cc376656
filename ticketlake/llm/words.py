"""Vectorized extraction of words and word n-grams as NumPy arrays of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlake.llm.arrays import flatten_bytes, lengths_to_offsets, segment_indices

# Lookup tables marking the byte values that are part of a word, including all non-ASCII bytes.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
LETTERS_AND_DIGITS = bytes(
    value > 0x7F or bytes([value]).isalnum() for value in range(256)
)

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split into hashed words.

    Text i has the words ``offsets[i]:offsets[i + 1]``, each a ``data[start:end]`` span. Nulls have no words.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NOT_WHITE_SPACE):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, text_offsets = flatten_bytes(lines)
        self.data = data.tobytes() + b"\n" * 8
        is_word_byte = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each non-empty span ``data[start:end]`` in eight-byte chunks."""
        chunk_counts = (ends - starts + 7) >> 3
        chunk_starts = np.repeat(starts, chunk_counts) + 8 * segment_indices(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            chunk_starts
        ]
        trimmed = chunks << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.cumsum(mix64(trimmed + remaining_bytes * _GOLDEN))[
            np.cumsum(chunk_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and per-text offsets. A text with fewer than ``n`` words yields one hash."""
        padded_starts = self.offsets[:-1] + n * np.arange(len(self.counts))
        padded = np.zeros(len(self.hashes) + n * (len(self.counts) + 1), np.uint64)
        padded[segment_indices(padded_starts, self.counts)] = self.hashes
        rolling_hashes = padded[:-n].copy()
        for shift in range(1, n):
            rolling_hashes *= _GOLDEN
            rolling_hashes += padded[shift : shift - n]
        ngram_counts = np.maximum(self.counts - n + 1, 1)
        return mix64(
            rolling_hashes[segment_indices(padded_starts, ngram_counts)]
        ), lengths_to_offsets(ngram_counts)
