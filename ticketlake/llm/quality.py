"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics each vote a document good or bad, or abstain. Expectation-maximisation estimates
each heuristic's accuracy from their agreement across the corpus (Dawid and Skene, "Maximum likelihood
estimation of observer error-rates", 1979). The posterior labels then train a linear model on hashed
features, which also scores documents on which the heuristics abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from ticketlake.llm.arrays import slice_by_bytes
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
from ticketlake.llm.quality_signals import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    Labeller,
    TextSignals,
)

QUALITY_THRESHOLD = 0.5

_NUM_VOTE_VALUES = 3
_SMOOTHING = 0.1
_EM_ITERATIONS = 200
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model over the classes bad (0) and good (1).

    ``prior[c]`` is the class prior, and ``habits[c, labeller, vote]`` is the probability of a
    labeller's vote given class ``c``.
    """

    prior: np.ndarray
    habits: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model from the distinct vote patterns and their counts.

        Each heuristic detects only one kind of defect, so the initial estimate uses only bad votes.
        """
        one_hot = np.eye(_NUM_VOTE_VALUES)[votes]
        p_good = 0.99 * 0.3 ** (votes == BAD).sum(axis=1)
        for _ in range(_EM_ITERATIONS):
            weights = np.stack([1 - p_good, p_good]) * counts
            class_counts = weights.sum(axis=1) + _SMOOTHING
            vote_counts = np.tensordot(weights, one_hot, 1) + _SMOOTHING
            # Add one correct vote as a pseudocount so a class keeps its meaning even if absent from the corpus.
            vote_counts[0, :, BAD] += 1
            vote_counts[1, :, GOOD] += 1
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good given its votes, or 1 if it has no bad votes."""
        log_ratio = np.log(self.habits[1] / self.habits[0])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        p_good = sigmoid(np.log(self.prior[1] / self.prior[0]) + log_ratio)
        return np.where((votes == BAD).any(axis=1), p_good, 1.0)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.prior[:, None, None] * self.habits
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / (
            1 - joint[:, :, ABSTAIN].sum(axis=0)
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: Weights
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        weights, bias = self.weights, self.bias

        def predict_proba(signals: TextSignals) -> np.ndarray:
            return sigmoid(bias + sum(map(weights.dot, signals.features()))) * (
                signals.counts > 0
            )

        @arrow_udf("double")
        def quality_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        predict_proba(TextSignals(texts[part]))
                        for part in slice_by_bytes(texts)
                    ]
                )
            )

        return quality_udf(text)


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    limits: SampleLimits = SampleLimits(8192),
) -> QualityModel:
    """Fit the label model on the votes for all texts, and the scorer on a sample bounded by ``limits``.

    Null and empty texts are excluded. Duplicates contribute to the vote counts but are deduplicated in
    the sample. A corpus without texts yields a model that keeps every text with at least one word.
    """
    texts_df = docs.select("text").filter(octet_length("text") > 0)
    votes_df = texts_df.withColumn("votes", _encode_votes(col("text"), labellers))
    # Collects at most 3 ** len(labellers) rows, regardless of corpus size.
    vote_patterns = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
    counts = vote_patterns["count"].to_numpy()
    label_model = LabelModel.fit(
        _decode_votes(vote_patterns["votes"], len(labellers)), counts
    )

    sample_modulus = max(1, int(counts.sum()) // limits.documents)
    sampled_df = votes_df.withColumn("draw", xxhash64("text")).filter(
        pmod("draw", lit(sample_modulus)) == 0
    )
    features = feature_column(
        col("text"), lambda batch: Features.combined(TextSignals(batch).features())
    )
    sample = collect_bounded_sample(
        sampled_df.select("draw", "votes", features.alias("features")), limits
    )
    posterior = label_model.posterior(_decode_votes(sample["votes"], len(labellers)))
    return QualityModel(
        label_model,
        *_fit_scorer(DesignMatrix(Features.from_arrow(sample["features"])), posterior)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, quality, keep)`` per row. Null ids and duplicates are preserved; other columns are ignored."""
    scored_df = docs.select("doc_id", model.score(col("text")).alias("quality"))
    return scored_df.withColumn("keep", col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``keep``, preserving all columns."""
    return docs.filter(model.score(col("text")) >= threshold)


def _encode_votes(text: Column, labellers: Sequence[Labeller]) -> Column:
    """Encode the votes as a single base-3 integer with one digit per labeller."""

    def encode(signals: TextSignals) -> np.ndarray:
        return sum(
            labeller.vote(signals) * _NUM_VOTE_VALUES**i
            for i, labeller in enumerate(labellers)
        )

    @arrow_udf("long")
    def votes_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [encode(TextSignals(texts[part])) for part in slice_by_bytes(texts)]
            )
        )

    return votes_udf(text)


def _decode_votes(votes: pa.ChunkedArray, num_labellers: int) -> np.ndarray:
    return (
        votes.to_numpy()[:, None]
        // _NUM_VOTE_VALUES ** np.arange(num_labellers)
        % _NUM_VOTE_VALUES
    )


def _fit_scorer(design: DesignMatrix, soft_labels: np.ndarray) -> tuple[Weights, float]:
    """Fit an L2-regularised logistic regression on soft labels. The last parameter is the bias."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design.times(parameters[:-1]) + parameters[-1]
        errors = sigmoid(logits) - soft_labels
        loss = (
            np.logaddexp(0, logits) - soft_labels * logits
        ).sum() + _L2_PENALTY / 2 * parameters @ parameters
        return (
            loss,
            np.append(design.transposed_times(errors), errors.sum())
            + _L2_PENALTY * parameters,
        )

    fitted = minimize(objective, np.zeros(len(design.keys) + 1), _MAX_ITERATIONS)
    return Weights(design.keys, fitted[:-1].astype(np.float32)), float(fitted[-1])
