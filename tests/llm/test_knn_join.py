import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, assert_rows_equal, connect
from tests.llm.corpus import documents
from ticketlake.llm import knn_join, queries
from ticketlake.llm.knn_join import BlockLayout, quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_LAYOUT = BlockLayout(pivots=24, queries_per_block=8, data_per_block=64)


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    rows = [
        (i, vector)
        for i, vector in rows
        if i is not None and vector is not None and None not in vector
    ]
    neighbors = []
    for query_idx, (query_id, query) in enumerate(rows):
        if query_id % 10 == 0:
            scores = [
                (-sum(a * b for a, b in zip(query, v)), i)
                for idx, (i, v) in enumerate(rows)
                if idx != query_idx
            ]
            neighbors += [
                (query_id, rank, i, -score)
                for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
            ]
    return neighbors


def search(spark, rows: list[tuple], k: int = 5):
    return top_inner_products(
        documents(spark, rows, VECTOR_SCHEMA), col("vec_id") % 10 == 0, k, SMALL_LAYOUT
    )


def test_clustered_data_gives_exact_results_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = 1000 * np.concatenate([np.eye(4), -np.eye(4)])
    rows = list(
        enumerate(
            (centroids[rng.integers(8, size=800)] + rng.normal(0, 9, (800, 4)))
            .astype(int)
            .tolist()
        )
    )
    tile_dfs, build_tiles = [], knn_join._tiles
    monkeypatch.setattr(
        knn_join,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[0],
    )
    assert_rows_equal(search(spark, rows), brute_force_knn(rows, 5))
    assignments = (
        tile_dfs[0].filter("NOT asks").select("group", "row").distinct().collect()
    )
    assert len(assignments) < 0.4 * len(rows) * len({row.group for row in assignments})


def test_handles_ties_varying_norms_skew_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    rows = list(
        enumerate(
            (rng.integers(-3, 4, (300, 3)) * rng.choice([1, 1, 9], (300, 1))).tolist(),
            -100,
        )
    )
    rows += [(i, [30, 1, 0]) for i in range(1000, 1150)]
    rows += [
        (2000, [0, 0, 0]),
        (2010, []),
        (2020, [5]),
        (2030, None),
        (2040, [1, None, 2]),
        (None, [99, 99, 99]),
    ]
    rows += [(2050, [-40, 2, 2])] * 2
    assert_rows_equal(search(spark, rows), brute_force_knn(rows, 5))


def test_handles_fewer_than_k_rows_and_scores_beyond_double_precision(spark):
    rows = [(0, [2**30 + 1, 1]), (1, [2**30 + 1, 2]), (2, [2**30 + 1, 3])]
    assert_rows_equal(search(spark, rows), brute_force_knn(rows, 5))
    with pytest.raises(ValueError, match="64 bits"):
        search(spark, [(0, [2**40])])


@pytest.mark.parametrize(
    "rows", [[], [(1, [1])], [(0, [1])]], ids=["no rows", "no query", "no candidate"]
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows).isEmpty()


def test_quantize_scales_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized = (
        spark.createDataFrame(zip(vectors), "v array<float>")
        .select(quantize(col("v")))
        .collect()
    )
    assert [row[0] for row in quantized] == [[128, -1], [], None, None, None, None]


def test_nearest_vectors_matches_sql_on_sample_embeddings(spark, large_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, large_dir),
        connect(large_dir),
        queries.NEAREST_VECTORS_SQL,
    )
