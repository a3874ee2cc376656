"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from ticketlake.llm import queries
from ticketlake.llm.linear import (
    SampleLimits,
    collect_bounded_sample,
    feature_column,
    minimize,
)
from ticketlake.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from ticketlake.llm.quality_signals import ABSTAIN, BAD, GOOD
from ticketlake.llm.toxicity import fit_severity, grade_severity, text_features

LABEL_SCHEMA = "doc_id long, grade int"


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.zeros(2), 100) == pytest.approx([1, 1], abs=1e-4)


def test_bounded_sample_respects_both_limits(spark):
    examples_df = spark.range(50).select(
        (col("id") % 20).alias("draw"),
        feature_column(lit("two words"), text_features).alias("features"),
    )
    assert collect_bounded_sample(examples_df, SampleLimits(5, 1000))[
        "draw"
    ].to_pylist() == [0, 1, 2, 3, 4]
    assert collect_bounded_sample(examples_df, SampleLimits(5, 9))[
        "draw"
    ].to_pylist() == [0, 1]


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((50_000, 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.1] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posterior(votes) >= 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.03


def test_quality_predictions_match_manual_labels(spark, large_dir):
    predictions_df = queries.document_quality(spark, large_dir).select(
        "doc_id", col("keep").cast("int")
    )
    labels_df = queries.read_table(spark, large_dir, "labels")
    keep_rates = dict(
        predictions_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.04


@pytest.mark.parametrize("junk", [0, 12], ids=["clean corpus", "with junk"])
def test_quality_filter_drops_only_junk_and_blank_texts(spark, junk):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, rng.randint(4, 200)), "a") for i in range(200)
    ] + make_edge_case_rows()
    # Synthetic junk: a navigation menu, all-caps text and a repeated phrase.
    junk_generators = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(tokens[:2] * 40),
    ]
    docs = documents(
        spark,
        rows
        + [
            (-1, make_junk(words(rng, 80)), "a") for make_junk in junk_generators * junk
        ],
    )
    model = fit_quality(docs)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "source"),
        [row for row in rows if (row[1] or "").strip()],
    )
    assert_rows_equal(
        score_quality(docs, model).filter("quality = 0").select("doc_id"),
        [(9000,), (9001,), (9002,), (None,)],
    )


def test_toxicity_predictions_match_held_out_labels(spark, large_dir):
    docs = queries.read_table(spark, large_dir, "documents")
    labels_df = queries.read_table(spark, large_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    is_held_out = xxhash64("text") % 3 == 0
    graded_df = grade_severity(
        docs.filter(is_held_out), fit_severity(docs.filter(~is_held_out), labels_df)
    )
    predictions_df = graded_df.select("doc_id", col("toxic").cast("int")).join(
        labels_df, "doc_id"
    )
    positive_rates = dict(predictions_df.groupBy("grade").avg("toxic").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_severity_model_predicts_four_ordinal_grades(spark):
    rng = random.Random(3)
    # Synthetic insults, each of which signals one severity grade.
    insults = {0: [], 1: ["grumbly"], 2: ["snarkle"], 5: ["VEXTROG!"]}
    grades = rng.choices(list(insults), [10, 4, 3, 1], k=900)
    rows = [
        (i, " ".join(words(rng, 60) + insults[grade] * 2), "a")
        for i, grade in enumerate(grades)
    ]
    long_toxic_row = (950, " ".join(words(rng, 20_000) + insults[5]), "a")
    docs = documents(spark, rows + make_edge_case_rows())
    training_labels = [
        *enumerate(grades[:600]),
        (0, grades[0]),
        (None, 5),
        (1, None),
        (9000, 0),
    ]
    labels_df = documents(spark, training_labels, "doc_id long, g int")
    model = fit_severity(docs, labels_df.withColumn("grade", col("g")))
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )

    predictions = grade_severity(docs, model, toxic_from=2).collect()
    for row, grade in zip(
        predictions[600:], grades[600:] + [0] * len(make_edge_case_rows()), strict=True
    ):
        assert (row.grade, row.toxic) == (
            grade,
            grade >= 2,
        ) and row.severity == pytest.approx(grade, abs=0.4)
    assert grade_severity(documents(spark, [long_toxic_row]), model).first().toxic


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(1, 3)], 3)], ids=["no labels", "one grade"]
)
def test_severity_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = documents(spark, [(1, "some text", "a"), (2, None, "a")])
    graded_df = grade_severity(
        docs, fit_severity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert_rows_equal(
        graded_df, [(doc_id, float(grade), grade, grade > 0) for doc_id in (1, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert score_quality(docs, fit_quality(docs)).isEmpty()
    assert grade_severity(
        docs, fit_severity(docs, spark.createDataFrame([(1, 0), (2, 1)], LABEL_SCHEMA))
    ).isEmpty()
