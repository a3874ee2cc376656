"""MinHash signatures over word shingles, and LSH banding."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from ticketlake.llm.arrays import to_binary_array, slice_by_bytes
from ticketlake.llm.words import TokenizedTexts, mix64

VALUE_BYTES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when the Jaccard similarity of their ``shingle_words``-word shingles reaches ``threshold``.

    Words are split on ASCII whitespace and compared without normalization. A text with fewer words is a
    single shingle, so null, empty and blank texts match each other. ``recall`` is the minimum probability
    that a pair at the threshold becomes a candidate; false negatives drop sharply above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two signatures collide when all ``rows`` values match in any of their ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, similarity: SimilarityConfig, max_permutations: int
    ) -> "Banding":
        """Choose the most rows per band (fewest false positives) that meet the recall within ``max_permutations``."""
        for rows in range(max_permutations, 0, -1):
            for bands in range(1, max_permutations // rows + 1):
                if (
                    cls(bands, rows).collision_chance(similarity.threshold)
                    >= similarity.recall
                ):
                    return cls(bands, rows)
        raise ValueError(f"{max_permutations} permutations cannot reach {similarity}")

    def collision_chance(self, jaccard: float) -> float:
        return 1 - math.pow(1 - jaccard**self.rows, self.bands)

    def hashes(self, signature: Column) -> Column:
        """Return an array with one 64-bit hash per band."""
        band_bytes = self.rows * VALUE_BYTES
        return transform(
            sequence(lit(0), lit(self.bands - 1)),
            lambda band: xxhash64(
                band, substring(signature, band * band_bytes + 1, band_bytes)
            ),
        )


def signature(text: Column, permutations: int, shingle_words: int) -> Column:
    """Return the MinHash signature of the full text: the minimum four-byte shingle hash for each permutation."""

    @arrow_udf("binary")
    def minhash(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_minhashes(
                *TokenizedTexts(texts[part]).ngrams(shingle_words), permutations
            )
            for part in slice_by_bytes(texts)
        ]
        return to_binary_array(
            np.concatenate(parts).ravel(), permutations * np.arange(len(texts) + 1)
        )

    return minhash(text)


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Compute each text's MinHash values using the permutations x -> (ax + b) mod 2^32 with odd a.

    This is the multiply-shift hash family, which is universal in its high bits.
    """
    seeds = mix64(np.arange(1, permutations + 1, dtype=np.uint64))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)
    keys = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(keys)
    minhashes = np.empty((permutations, len(offsets) - 1), "<u4")
    for minhash_row, multiplier, increment in zip(minhashes, multipliers, increments):
        np.multiply(keys, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, offsets[:-1], out=minhash_row)
    return minhashes.T
