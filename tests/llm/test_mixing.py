import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, find_python_operators
from ticketlake.llm import queries
from ticketlake.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = [source for source in sorted_sources if source not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_meets_targets(plan_rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in rows if row.size
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(["hot", "Z", "é", "b", None], [60, 5, 10, 10, 5], k=3000)
    generated_rows = [
        (i, "w w " * rng.randint(1, 300), source) for i, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        (5000, "", "only empty"),
        *[(5001, "the same row", "hot")] * 500,
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(documents(spark, rows), fan_in=16)


def test_each_source_is_within_half_a_document_of_target(plan, rows):
    assert not find_python_operators(plan)
    expected_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert_rows_equal(plan.select("doc_id", "source", "size"), expected_sizes)
    assert_meets_targets(plan.collect())


def test_sampling_rate_is_independent_of_document_length(plan):
    hot_rows = plan.filter("source = 'hot' AND doc_id < 5000").collect()
    sampling_rate = hot_rows[0].target / hot_rows[0].source_size
    assert 0.1 < sampling_rate % 1 < 0.9
    for copies in (
        [row.copies for row in hot_rows if row.size <= 80],
        [row.copies for row in hot_rows if row.size > 220],
    ):
        assert sum(copies) / len(copies) == pytest.approx(sampling_rate, abs=0.07)


def test_mix_matches_plan_regardless_of_partitioning(spark, plan, rows):
    docs = documents(spark, rows[::-1]).repartition(5)
    mixed_df = mix_sources(docs, fan_in=16)
    assert mixed_df.columns == docs.columns and not find_python_operators(mixed_df)
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    )
    assert (
        Counter(collect_sorted_rows(mixed_df.select("doc_id", "source")))
        == expected_counts
    )


def test_targets_use_explicit_source_weights(spark):
    sources_df = spark.createDataFrame(
        [("a", 10), ("b", 100), (None, 50), ("c", 40)],
        "source string, source_size long",
    )
    targets_df = compute_source_targets(
        sources_df, MixConfig({"a": 6, "b": 3, None: 1}, budget=1.0, max_epochs=4)
    )
    assert_rows_equal(
        targets_df.drop("source_size"),
        [("a", 40.0), ("b", 120.0), (None, 40.0), ("c", 0.0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents(spark, [])).isEmpty()
        and mix_sources(documents(spark, [])).isEmpty()
    )


def test_source_mix_meets_targets_on_sample_corpus(spark, small_dir):
    plan_rows = queries.source_mix(spark, small_dir).collect()
    assert_meets_targets(plan_rows)
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in plan_rows)
