"""Logistic regression that scans its training data only once."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, exp, lit, sequence, transform

from ticketlake.workspace import materialize

# Precision of a normal prior on each standardised coefficient. It matters for small training sets.
_L2_PENALTY = 10.0


def fit_logistic_regression(
    training_df: DataFrame,
    label_col: str,
    numeric: Sequence[str] = (),
    categorical: Mapping[str, int] | None = None,
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    ``categorical`` maps zero-indexed integer columns to their number of levels. All features should
    have low cardinality: identical examples are aggregated into one weighted row, so the solver
    iterates over a small table. Scoring is then plain arithmetic in generated code.
    """
    categorical = categorical or {}
    grouped = training_df.groupBy(
        col(label_col).cast("double").alias("label"), *numeric, *categorical
    )
    weighted_df = materialize(grouped.count(), "examples")
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    total_count = sum(label_counts.values())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (total_count + 2))

    def one_hot_encode(name: str, num_levels: int) -> Column:
        level_indices = sequence(lit(0), lit(num_levels - 1))
        return transform(
            level_indices, lambda level: (level == col(name)).cast("double")
        )

    indicators = (
        one_hot_encode(name, num_levels) for name, num_levels in categorical.items()
    )
    features = array_to_vector(
        concat(array(*numeric).cast("array<double>"), *indicators)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_L2_PENALTY / total_count, tol=1e-4
    )
    # Sort the small table in one partition so the fit is bit-for-bit reproducible.
    sorted_df = weighted_df.coalesce(1).sortWithinPartitions(*weighted_df.columns)
    model = estimator.fit(sorted_df.withColumn("features", features))

    coefficients = iter(model.coefficients.toArray().tolist())
    log_odds = lit(model.intercept)
    for name in numeric:
        log_odds += col(name) * next(coefficients)
    for name, num_levels in categorical.items():
        log_odds += lit([next(coefficients) for _ in range(num_levels)])[col(name)]
    return 1 / (1 + exp(-log_odds))
