"""Sparse hashed features, linear scoring, and model fitting on a bounded sample."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, size

from ticketlake.llm.arrays import lengths_to_offsets, segment_sums, slice_by_bytes
from ticketlake.workspace import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and total feature entries in a training sample."""

    documents: int = 16_384
    entries: int = 6_000_000


class Features(NamedTuple):
    """Sparse features in CSR layout.

    Text i has the 32-bit feature hashes ``keys[offsets[i]:offsets[i + 1]]``, each with a value.
    """

    offsets: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Features":
        """Build features from the occurrence count of each distinct hash in each text."""
        prefixes = np.arange(len(offsets), dtype=np.uint64) << 32
        entries, counts = np.unique(
            np.repeat(prefixes[:-1], np.diff(offsets)) | hashes >> 32,
            return_counts=True,
        )
        return cls(
            np.searchsorted(entries, prefixes),
            entries.astype(np.uint32),
            counts.astype(np.float32),
        )

    @classmethod
    def combined(cls, feature_sets: Sequence["Features"]) -> "Features":
        """Concatenate several feature sets computed over the same texts."""
        order = np.argsort(
            np.concatenate([features.texts() for features in feature_sets]),
            kind="stable",
        )
        offsets, keys, values = zip(*feature_sets)
        return cls(
            sum(offsets), np.concatenate(keys)[order], np.concatenate(values)[order]
        )

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> "Features":
        keys, values = (field.combine_chunks() for field in rows.flatten())
        offsets = lengths_to_offsets(keys.value_lengths().to_numpy())
        return cls(
            offsets,
            keys.flatten().to_numpy().view(np.uint32),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.Array:
        offsets = pa.array(self.offsets, pa.int32())
        flat_arrays = self.keys.view(np.int32), self.values.astype(np.float32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["keys", "values"])

    def texts(self) -> np.ndarray:
        """Return the text index of each entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def scaled(self, factors: np.ndarray) -> "Features":
        """Return a copy with each text's values multiplied by its factor."""
        return self._replace(
            values=self.values
            * np.repeat(factors.astype(np.float32), np.diff(self.offsets))
        )


class Weights(NamedTuple):
    """Weights for the sorted feature hashes in ``keys``. All other features have zero weight."""

    keys: np.ndarray
    values: np.ndarray

    def dot(self, features: Features) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(features.offsets) - 1)
        idx = np.minimum(np.searchsorted(self.keys, features.keys), len(self.keys) - 1)
        return segment_sums(
            (self.keys[idx] == features.keys) * self.values[idx] * features.values,
            features.offsets,
        )


class DesignMatrix:
    """Sparse matrix of a sample, with one column per feature that occurs in at least two texts."""

    def __init__(self, features: Features):
        keys, doc_freq = np.unique(features.keys, return_counts=True)
        self.keys = keys[doc_freq > 1]
        key_to_column = np.where(doc_freq > 1, np.cumsum(doc_freq > 1) - 1, -1).astype(
            np.int32
        )
        column_idx = key_to_column[np.searchsorted(keys, features.keys)]
        in_vocabulary = column_idx >= 0
        self._lengths = segment_sums(in_vocabulary, features.offsets).astype(np.int64)
        self._offsets = lengths_to_offsets(self._lengths)
        self._columns = column_idx[in_vocabulary].astype(np.intp)
        self._values = features.values[in_vocabulary]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, returning one score per text."""
        return segment_sums(
            weights.astype(np.float32)[self._columns] * self._values, self._offsets
        )

    def transposed_times(self, per_text: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ per_text``, returning one total per column."""
        per_entry = np.repeat(per_text, self._lengths)
        per_entry *= self._values
        return np.bincount(self._columns, per_entry, len(self.keys))

    def shrunk_means(self, per_text: np.ndarray, pseudocount: int) -> np.ndarray:
        """Average ``per_text`` over the texts containing each feature, smoothed with ``pseudocount`` zeros."""
        totals = np.bincount(
            self._columns, np.repeat(per_text, self._lengths), len(self.keys)
        )
        return totals / (
            np.bincount(self._columns, minlength=len(self.keys)) + pseudocount
        )


def feature_column(text: Column, featurize: Callable[[pa.Array], Features]) -> Column:
    @arrow_udf("keys array<int>, values array<float>")
    def hashed_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize(texts[part]).to_arrow() for part in slice_by_bytes(texts)]
        )

    return hashed_features(text)


def collect_bounded_sample(examples: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect the ``examples`` with the lowest distinct ``draw``, up to the document and feature entry limits."""
    deduplicated = materialize(examples.dropDuplicates(["draw"]), "examples")
    sizes = deduplicated.select("draw", size("features.keys").alias("entries"))
    candidates = sizes.orderBy("draw").limit(limits.documents).toArrow()
    draws = candidates["draw"].to_numpy()[
        np.cumsum(candidates["entries"].to_numpy()) <= limits.entries
    ]
    is_sampled = col("draw") <= int(draws[-1]) if len(draws) else lit(False)
    return deduplicated.filter(is_sampled).toArrow().sort_by("draw")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_iter: int,
    history_size: int = 6,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a smooth ``objective`` that returns its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=history_size)
    for _ in range(max_iter):
        direction = _lbfgs_direction(gradient, history)
        for halvings in range(30):
            step = direction / 2**halvings
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
        if not new_value < value - 1e-7 * abs(value):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
