"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

Based on Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce", 2012. Queries and
data are partitioned by their nearest pivot. Per-cell statistics bound the distance to a query's k-th
neighbour, and a data vector is replicated only to the query groups in which it could be a result. Each
task then searches one bounded block of data for one bounded block of queries.

The bounds require distances, so vectors are mapped onto a unit sphere: data vectors get an extra
coordinate that equalizes their norms, and queries are normalized. A higher inner product then means a
smaller distance. Scores are still computed from the integer vectors. Pruning is less effective on
poorly clustered data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlake.llm.columns import get_shuffle_partitions
from ticketlake.workspace import materialize

# Far larger than the rounding error of unit-sphere distances, so ties at a bound are never pruned.
_DISTANCE_TOLERANCE = 1e-5
_SAMPLES_PER_PIVOT = 16
_KMEANS_ITERATIONS = 8
_ROWS_PER_PRODUCT = 128
_HIT_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


@dataclass(frozen=True)
class BlockLayout:
    """Maximum pivot count and rows per block. These affect performance only, never the result."""

    pivots: int = 1024
    queries_per_block: int = 16_384
    data_per_block: int = 8192


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, layout: BlockLayout = BlockLayout()
) -> DataFrame:
    """Return up to ``k`` top-scoring other rows for each query as ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; ``is_query`` selects the queries.
    Ties are broken by the smaller id. Rows with a null id, vector or component are dropped, shorter
    vectors are zero-padded, and duplicate rows count as separate queries and candidates. Other columns
    are ignored, and empty input produces empty output. Raises ``ValueError`` if scores could overflow
    64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        coalesce(is_query, lit(False)).alias("is_query"),
    ).where(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    num_rows, num_queries, width, max_squared_norm = rows.agg(
        F.count("*"), count_if("is_query"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    if not num_queries:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if max_squared_norm >= 2**62:
        raise ValueError("inner products of these vectors could exceed 64 bits")

    space = _VectorSpace(width, math.sqrt(max_squared_norm) or 1.0)
    pivots = _choose_pivots(
        rows, num_rows, space, min(layout.pivots, math.isqrt(num_rows))
    )
    placed = materialize(_assign_cells(rows, space, pivots), "cells")
    query_routes, data_routes = _plan_routes(
        _Summary.of(placed, len(pivots), k), pivots, k, layout
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, space, k)

    tiles = _tiles(
        placed, spark.createDataFrame(query_routes), spark.createDataFrame(data_routes)
    )
    tile_key = ["group", "query_block", "data_block"]
    partitioned = tiles.repartition(get_shuffle_partitions(rows), *tile_key)
    hits = partitioned.groupBy(tile_key).applyInArrow(
        search_tile, from_arrow_schema(_HIT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _VectorSpace:
    width: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Build a zero-padded matrix: float64 for speed if it can hold every score exactly, otherwise int64."""
        matrix = np.zeros(
            (len(vectors), self.width), np.float64 if self.radius < 2**26 else np.int64
        )
        matrix[np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten()
        )
        return matrix

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = self.matrix(vectors) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        matrix = self.matrix(vectors)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.column_stack([matrix / np.maximum(norms, 1), np.zeros(len(matrix))])


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunks = np.array_split(points, len(points) // 1024 + 1)
    cells = np.concatenate(
        [_pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )
    return cells, np.linalg.norm(points - pivots[cells], axis=1)


def _choose_pivots(
    rows: DataFrame, num_rows: int, space: _VectorSpace, num_pivots: int
) -> np.ndarray:
    """Return k-means centroids fitted on a sample of ``_SAMPLES_PER_PIVOT`` rows per pivot."""
    size = num_pivots * _SAMPLES_PER_PIVOT
    sample = (
        rows.sample(min(1.0, 2 * size / num_rows), seed=0)
        .orderBy(xxhash64("vec_id", "vector"))
        .limit(size)
    )
    points = space.data_points(
        sample.select("vector").toArrow()["vector"].combine_chunks()
    )
    pivots = np.unique(points[:num_pivots], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        cells, _ = _find_nearest_pivots(points, pivots)
        pivots = np.stack(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(
    rows: DataFrame, space: _VectorSpace, pivots: np.ndarray
) -> DataFrame:
    """Add a row id and each row's cell and pivot distance as a data point and, for queries, as a query point."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distance = _find_nearest_pivots(
                space.data_points(batch["vector"]), pivots
            )
            query_cell = np.zeros_like(cell)
            query_distance = np.zeros_like(distance)
            query_idx = np.flatnonzero(batch["is_query"].to_numpy(zero_copy_only=False))
            query_cell[query_idx], query_distance[query_idx] = _find_nearest_pivots(
                space.query_points(batch["vector"].take(query_idx)), pivots
            )
            new_cols = {
                "cell": cell,
                "distance": distance,
                "query_cell": query_cell,
                "query_distance": query_distance,
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | new_cols
            )

    schema = (
        "vec_id long, vector array<long>, is_query boolean,"
        " cell long, distance double, query_cell long, query_distance double"
    )
    return rows.mapInArrow(assign_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


@dataclass(frozen=True)
class _Summary:
    """Per-cell statistics: the data row count with the k + 1 smallest and the largest pivot distances,
    and the query count with the largest query-to-pivot distance.
    """

    data: np.ndarray
    closest: np.ndarray
    farthest: np.ndarray
    queries: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, placed: DataFrame, num_cells: int, k: int) -> "_Summary":
        data_counts, query_counts = np.zeros((2, num_cells), np.int64)
        closest, (farthest, radius) = np.full((num_cells, k + 1), np.inf), np.zeros(
            (2, num_cells)
        )
        for cell, count, distance in (
            placed.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            data_counts[cell], farthest[cell] = count, distance
        rank = (
            row_number()
            .over(Window.partitionBy("cell").orderBy("distance"))
            .alias("place")
        )
        for cell, distance, pos in (
            placed.select("cell", "distance", rank)
            .where(col("place") <= k + 1)
            .collect()
        ):
            closest[cell, pos - 1] = distance
        query_stats = (
            placed.where("is_query")
            .groupBy("query_cell")
            .agg(F.count("*"), F.max("query_distance"))
        )
        for cell, count, distance in query_stats.collect():
            query_counts[cell], radius[cell] = count, distance
        return cls(data_counts, closest, farthest, query_counts, radius)


def _plan_routes(
    summary: _Summary, pivots: np.ndarray, k: int, layout: BlockLayout
) -> tuple[pa.Table, pa.Table]:
    """Return each query cell's group and, per group and data cell, the minimum pivot distance of a candidate.

    Every query in cell i has at least k other rows within ``knn_bound``. A data row in cell j at distance
    d from its pivot is at least ``pivot_distances[i, j] - radius[i] - d`` away from all of those queries.
    """
    pivot_distances = _pairwise_distances(pivots, pivots)
    query_routes, data_routes = [], []
    for group, cells in enumerate(
        _group_nearby_cells(summary.queries, pivot_distances, layout.queries_per_block)
    ):
        upper_bounds = (pivot_distances[cells, :, None] + summary.closest).reshape(
            len(cells), -1
        )
        knn_bound = summary.radius[cells] + np.partition(upper_bounds, k, axis=1)[:, k]
        min_distance = (
            pivot_distances[cells] - (summary.radius[cells] + knn_bound)[:, None]
        ).min(axis=0) - _DISTANCE_TOLERANCE
        candidate_cells = np.flatnonzero(summary.farthest >= min_distance)
        group_fields = {
            "group": group,
            "query_blocks": -(
                -summary.queries[cells].sum() // layout.queries_per_block
            ),
            "data_blocks": -(
                -summary.data[candidate_cells].sum() // layout.data_per_block
            ),
        }
        query_routes.append(_table(group_fields, query_cell=np.array(cells)))
        data_routes.append(
            _table(
                group_fields, cell=candidate_cells, least=min_distance[candidate_cells]
            )
        )
    return pa.concat_tables(query_routes), pa.concat_tables(data_routes)


def _table(constants: dict[str, int], **columns: np.ndarray) -> pa.Table:
    names = [*constants, *columns]
    return pa.table(
        [
            array.copy()
            for array in np.broadcast_arrays(*constants.values(), *columns.values())
        ],
        names,
    )


def _group_nearby_cells(
    query_counts: np.ndarray, pivot_distances: np.ndarray, max_queries: int
) -> Iterator[list[int]]:
    """Yield groups of nearby cells with at most ``max_queries`` queries. An oversized cell gets its own group."""
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        group_size = max(
            1,
            int(
                np.searchsorted(
                    np.cumsum(query_counts[remaining]), max_queries, side="right"
                )
            ),
        )
        yield remaining[:group_size].tolist()
        remaining = remaining[group_size:]


def _tiles(
    placed: DataFrame, query_routes: DataFrame, data_routes: DataFrame
) -> DataFrame:
    """Hash each row to one block on its side and replicate it for each block on the other side of its group.

    The routing tables have at most one row per pair of pivots, so they are safe to broadcast.
    """

    def replicate_to_tiles(routed: DataFrame, side: str, other_side: str) -> DataFrame:
        return routed.select(
            "group",
            pmod(xxhash64("row"), col(f"{side}_blocks")).alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            lit(side == "query").alias("asks"),
            "row",
            "vec_id",
            "vector",
        )

    queries = placed.where("is_query").join(broadcast(query_routes), "query_cell")
    data = placed.join(broadcast(data_routes), "cell").where("distance >= least")
    return replicate_to_tiles(queries, "query", "data").unionByName(
        replicate_to_tiles(data, "data", "query")
    )


def _search_tile(tile: pa.Table, space: _VectorSpace, k: int) -> pa.Table:
    is_query = tile["asks"].to_numpy()
    if is_query.all() or not is_query.any():
        return _HIT_SCHEMA.empty_table()
    data = tile.filter(~is_query).sort_by("vec_id")
    candidates = space.matrix(data["vector"].combine_chunks())
    row_ids = data["row"].to_numpy()
    vec_ids = data["vec_id"].to_numpy()
    masked_score = np.iinfo(np.int64).min
    hits = []
    for queries in tile.filter(is_query).combine_chunks().to_batches(_ROWS_PER_PRODUCT):
        scores = space.matrix(queries["vector"]) @ candidates.T
        scores[queries["row"].to_numpy()[:, None] == row_ids] = masked_score
        query_idx = np.arange(len(queries))
        for _ in range(min(k, len(vec_ids))):
            best_idx = scores.argmax(axis=1)
            best_scores = scores[query_idx, best_idx].astype(np.int64)
            scores[query_idx, best_idx] = masked_score
            matches = pa.table(
                [queries["row"], queries["vec_id"], vec_ids[best_idx], best_scores],
                schema=_HIT_SCHEMA,
            )
            hits.append(matches.filter(best_scores > masked_score))
    return pa.concat_tables(hits).combine_chunks()
