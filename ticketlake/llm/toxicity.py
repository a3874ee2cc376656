"""Grade toxicity with cumulative-link ordinal regression on hashed words and word stems.

Each text has one linear score s, and the probability that its grade is at most the k-th is σ(θₖ - s)
(McCullagh, "Regression models for ordinal data", 1980). All thresholds share the same weights, so rare
severe grades benefit from examples of milder ones, and the cumulative probabilities are always monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, when, xxhash64

from ticketlake.llm.arrays import slice_by_bytes
from ticketlake.llm.columns import text_or_empty
from ticketlake.llm.linear import (
    DesignMatrix,
    Features,
    SampleLimits,
    Weights,
    collect_bounded_sample,
    feature_column,
    minimize,
    sigmoid,
)
from ticketlake.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, mix64

_STEM_BYTES = 5
# Feature values are term frequencies per 200 words, damped for short texts. They are clipped so that
# a long text cannot dilute a toxic term and a single repeated word cannot dominate the score.
_RATE_WORDS = 200
_DAMPING_WORDS = 100
_RATE_RANGE = (0.5, 2)
_PRIOR_TEXTS = 5
_WEIGHT_PENALTY, _THRESHOLD_PENALTY = 0.003, 0.001
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model. Ascending ``thresholds`` separate the sorted ``grades`` seen in training."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: Weights

    def chances(self, text: Column) -> Column:
        """Return an array of grade probabilities. Null or wordless text gets the lowest grade with probability 1."""
        thresholds = self.thresholds
        weights = self.weights

        def predict_proba(features: Features) -> np.ndarray:
            scores = np.where(
                np.diff(features.offsets) > 0, weights.dot(features), -np.inf
            )
            return np.diff(sigmoid(thresholds - scores[:, None]), prepend=0, append=1)

        @arrow_udf("array<double>")
        def predict_proba_udf(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [
                    predict_proba(text_features(texts[row_slice]))
                    for row_slice in slice_by_bytes(texts)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, probs.shape[1]), probs.ravel()
            )

        return predict_proba_udf(text)


def text_features(texts: pa.Array) -> Features:
    """Compute each full text's term frequencies for lowercased words and their prefixes (approximate stems)."""
    words = TokenizedTexts(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    stems = mix64(
        words.span_hashes(
            words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
        )
    )
    counts = Features.counted(
        np.column_stack([words.hashes, stems]).ravel(), 2 * words.offsets
    )
    rates = counts.scaled(_RATE_WORDS / (words.counts + _DAMPING_WORDS))
    return rates._replace(values=rates.values.clip(*_RATE_RANGE))


def fit_severity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> SeverityModel:
    """Fit a model on a sample, capped by ``limits``, of the documents in ``labels`` ``(doc_id, grade)``.

    Grades are ordinal integers. Labels with a null id or grade are ignored, and duplicate texts count
    once per grade. With a single grade the model always predicts it; with no labels it predicts 0.
    """
    valid_labels = labels.select("doc_id", col("grade").cast("int")).dropna().distinct()
    # Limit the labels so they are safe to broadcast, which avoids shuffling the corpus.
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id", "grade")).limit(
        limits.documents
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = feature_column(col("text"), text_features).alias("features")
    sample = collect_bounded_sample(
        texts.select(xxhash64("text", "grade").alias("draw"), "grade", features), limits
    )

    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        empty = np.empty(0)
        return SeverityModel(
            grades if len(grades) else np.zeros(1, int), empty, Weights(empty, empty)
        )
    return SeverityModel(
        grades,
        *_fit_ordinal(DesignMatrix(Features.from_arrow(sample["features"])), levels)
    )


def grade_severity(
    docs: DataFrame, model: SeverityModel, toxic_from: int = 1
) -> DataFrame:
    """Score every row and return ``(doc_id, severity, grade, toxic)``.

    ``severity`` is the expected grade and ``grade`` is the median. A text is ``toxic`` if its median
    grade is at least ``toxic_from``. Null ids and duplicate rows are kept, and extra columns are ignored.
    """
    grades = model.grades.tolist()
    probs = [col("chances")[level] for level in range(len(grades))]
    expected_grade = sum(grade * prob for grade, prob in zip(grades, probs))
    median_candidates = [
        when(sum(probs[: level + 1]) >= 0.5, grade)
        for level, grade in enumerate(grades)
    ]
    predictions = docs.select(
        "doc_id", model.chances(col("text")).alias("chances")
    ).select(
        "doc_id",
        expected_grade.alias("severity"),
        coalesce(*median_candidates).alias("grade"),
    )
    return predictions.withColumn("toxic", col("grade") >= toxic_from)


def _fit_ordinal(
    design: DesignMatrix, levels: np.ndarray
) -> tuple[np.ndarray, Weights]:
    """Fit thresholds and weights by L2-regularized maximum likelihood.

    Thresholds are parameterized as the first threshold plus log gaps, which keeps them ordered.
    Few words are informative, so each weight's prior scale depends on how far the texts with that
    feature deviate from the mean grade. This acts like feature selection but keeps the objective smooth.
    """
    n_thresholds = levels.max()
    prior_scale = (
        design.shrunk_means((levels - levels.mean()) / n_thresholds, _PRIOR_TEXTS) ** 2
    )

    def to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params = params[:n_thresholds]
        weights = params[n_thresholds:]
        cutpoints = np.concatenate(
            [[-np.inf], to_thresholds(threshold_params), [np.inf]]
        )
        scores = design.times(weights * prior_scale)
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + sigmoid(lower)
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        grad_weights = -design.transposed_times(grad_upper + grad_lower) * prior_scale
        grad_penalty = np.append(
            _THRESHOLD_PENALTY * threshold_params, _WEIGHT_PENALTY * weights
        )
        return (
            loss + grad_penalty @ params / 2,
            np.append(grad_threshold_params, grad_weights) + grad_penalty,
        )

    fitted = minimize(
        objective, np.zeros(n_thresholds + len(design.keys)), _MAX_ITERATIONS
    )
    return to_thresholds(fitted[:n_thresholds]), Weights(
        design.keys, (fitted[n_thresholds:] * prior_scale).astype(np.float32)
    )
