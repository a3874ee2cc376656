"""MinHash LSH band join that finds verified similar pairs without materializing every pair in a bucket.

Exact duplicates are first collapsed into one *node*. A bucket (the nodes sharing a band hash) is
identified by its smallest node, the *anchor*. Near duplicates share many buckets with the same anchor,
so all buckets of an anchor form one *cell*, and a text is shuffled once per cell rather than once per
band. Each cell is hash-partitioned into *blocks* of bounded size; nearly all cells have just one. A task
takes a *tile* (a pair of blocks), verifies its candidate pairs on their full shingle sets, and returns
a summary per node.

Boilerplate can fill a cell with dissimilar texts. Before a cell is split into several blocks, nodes
with too many unique shingles to reach the threshold with any other node are therefore pruned from it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlake.llm.arrays import slice_by_bytes
from ticketlake.llm.columns import digest, get_shuffle_partitions, text_or_empty
from ticketlake.llm.minhash import Banding, SimilarityConfig
from ticketlake.llm.ordering import position
from ticketlake.llm.words import TokenizedTexts
from ticketlake.operators.joins import skew_join
from ticketlake.workspace import materialize

BLOCK_TEXTS = 1024
# Texts longer than this count proportionally more toward the block size.
_BYTES_PER_BLOCK_SLOT = 4096
_SHINGLES_PER_PRODUCT = 2048

ROW_KEY = ["digest", "position"]
_TILE_RESULT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "root": pa.int64(),
        "links": pa.int64(),
        "jaccard": pa.float64(),
        "match_id": pa.int64(),
    }
)


def row_key() -> list[Column]:
    """Return a document's ``ROW_KEY`` columns. Including the id avoids skew from heavily duplicated texts."""
    return [digest(text_or_empty()).alias("digest"), position().alias("position")]


@dataclass(frozen=True)
class BandJoin:
    """The materialized result of shuffling a corpus on its band hashes.

    The ``verify`` methods return one ``(node, root, links, jaccard, match_id)`` row for each tile in
    which a node has a link: the smallest connected node in that tile, the number of linked documents,
    and the best match. Each pair is counted only once, in the tile of its first colliding band.
    """

    documents: DataFrame  # doc_id, digest
    nodes: (
        DataFrame  # node, digest, copies, and the doc_id and position of the first copy
    )
    members: DataFrame  # colliding nodes, with their text and their anchor in each band
    places: DataFrame  # node, cell, and the fraction of a block that the node occupies
    similarity: SimilarityConfig

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        signature: Column,
        banding: Banding,
        similarity: SimilarityConfig,
        block_texts: int,
    ) -> "BandJoin":
        signatures = docs.select(
            col("doc_id").cast("long"), *row_key(), signature.alias("signature")
        )
        banded = materialize(
            signatures.withColumn("bands", banding.hashes(col("signature"))).drop(
                "signature"
            ),
            "bands",
        )
        deduplicated = banded.groupBy("digest").agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.min("position").alias("position"),
            first("bands").alias("bands"),
        )
        nodes = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        colliding = materialize(
            nodes.drop("bands").join(
                _find_bucket_anchors(nodes, banding.bands), "node"
            ),
            "anchors",
        )
        members = docs.select(*row_key(), text_or_empty().alias("text")).join(
            colliding, ROW_KEY
        )
        members = materialize(members.dropDuplicates(ROW_KEY).drop(*ROW_KEY), "members")
        assignments = materialize(
            _assign_blocks(members, similarity, block_texts), "places"
        )
        return cls(
            banded.select("doc_id", "digest"),
            nodes.drop("bands"),
            members,
            assignments,
            similarity,
        )

    def per_document(self, per_node: DataFrame) -> DataFrame:
        """Expand ``per_node`` from one row per ``digest`` to one row per document."""
        return skew_join(self.documents, per_node, "digest")

    def verify_all(self) -> DataFrame:
        """Verify every candidate pair. The cost is quadratic in the number of blocks per cell."""
        return self._verify_unsettled(self.places.withColumn("settled", lit(False)))

    def verify_adjacent(self) -> DataFrame:
        """Compare each block with itself and the next, connecting a dense cluster of any size at linear cost."""
        block = _block(col("blocks"))
        other_blocks = sequence(
            greatest(block - 1, lit(0)), least(block + 1, col("blocks") - 1)
        )
        return self._verify(
            skew_join(self.places, _cells(self.places), "cell"), block, other_blocks
        )

    def verify_rest(self, labels: DataFrame) -> DataFrame:
        """Verify all pairs that could still merge two components, given ``labels`` from ``verify_adjacent``.

        Nodes in a cell's largest component do not need to be compared with each other again.
        """
        assignments = skew_join(
            self.places, _cells(self.places).where("blocks > 2"), "cell"
        )
        labelled = assignments.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        labelled = materialize(labelled, "places")
        sizes = labelled.groupBy("cell", "component").count()
        largest = sizes.groupBy("cell").agg(
            F.max(struct("count", "component"))["component"].alias("largest")
        )
        with_largest = skew_join(labelled, largest, "cell")
        return self._verify_unsettled(
            with_largest.withColumn("settled", col("component") == col("largest"))
        )

    def _verify_unsettled(self, assignments: DataFrame) -> DataFrame:
        """Verify every block pair with at least one open (unsettled) block. Open blocks are numbered first."""
        is_settled = col("settled")
        open_blocks = col("open_blocks")
        settled_blocks = col("settled_blocks")
        cells = assignments.groupBy("cell").agg(
            _count_blocks(~is_settled).alias("open_blocks"),
            _count_blocks(is_settled).alias("settled_blocks"),
        )
        block = when(is_settled, open_blocks + _block(settled_blocks)).otherwise(
            _block(open_blocks)
        )
        other_blocks = sequence(
            lit(0),
            when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks) - 1,
        )
        return self._verify(
            skew_join(assignments, cells.where(open_blocks > 0), "cell"),
            block,
            other_blocks,
        )

    def _verify(
        self, assignments: DataFrame, block: Column, other_blocks: Column
    ) -> DataFrame:
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, similarity)

        routes = assignments.select(
            "node", "cell", block.alias("block"), explode(other_blocks).alias("other")
        )
        routes = routes.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        tile_key = ["cell", "low", "high"]
        tile_rows = routes.join(self.members, "node").drop("other")
        partitioned = tile_rows.repartition(
            get_shuffle_partitions(tile_rows), *tile_key
        )
        return partitioned.groupBy(tile_key).applyInArrow(
            verify_tile, from_arrow_schema(_TILE_RESULT_SCHEMA)
        )


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("cell", "node"), num_blocks)


def _count_blocks(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("share")).otherwise(0))).cast("long")


def _cells(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cell").agg(_count_blocks(lit(True)).alias("blocks"))


def _assign_blocks(
    members: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Assign each node its cells and its share of a block, pruning isolated nodes from multi-block cells.

    Shares are decimals so that a retried task sums them to the same block count.
    """
    slots = greatest(octet_length("text") / _BYTES_PER_BLOCK_SLOT, lit(1))
    share = least(slots / block_texts, lit(1)).cast("decimal(18, 12)").alias("share")
    assignments = members.select(
        "node", share, explode(array_distinct(array_compact("anchors"))).alias("cell")
    )
    cell_flags = _cells(assignments).select(
        "cell", (col("blocks") > 1).alias("is_crowded")
    )
    flagged = materialize(skew_join(assignments, cell_flags, "cell"), "crowds")
    isolated = _find_isolated_nodes(
        members.join(flagged.where("is_crowded"), "node", "left_semi"), similarity
    )
    return flagged.join(
        isolated.withColumn("is_crowded", lit(True)),
        ["node", "is_crowded"],
        "left_anti",
    )


def _find_isolated_nodes(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes whose fraction of shingles shared with the rest of ``members`` is below the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            hashes, shingle_idx, text_idx = _shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            columns = (
                chunk["node"].take(text_idx),
                np.bincount(text_idx)[text_idx],
                hashes.view(np.int64)[shingle_idx],
            )
            yield pa.record_batch(list(columns), ["node", "size", "shingle"])

    shingles = members.select("node", "text").mapInArrow(
        explode_shingles, "node long, size long, shingle long"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("texts"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = shingle_stats.where("texts = 1").groupBy("node", "size").count()
    return unique_counts.where(
        (col("size") - col("count")) / col("size") < similarity.threshold
    ).select("node")


def _find_bucket_anchors(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Return ``(node, anchors)`` for colliding nodes. The anchor is null for bands without a collision."""
    entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), count("*").alias("nodes"))
        .where("nodes > 1")
    )
    anchor_by_band = map_from_entries(collect_list(struct("band", "anchor"))).alias(
        "found"
    )
    anchors = transform(
        sequence(lit(0), lit(num_bands - 1)), lambda band: try_element_at("found", band)
    )
    collisions = skew_join(entries, shared_buckets, "bucket")
    return (
        collisions.groupBy("node")
        .agg(anchor_by_band)
        .select("node", anchors.alias("anchors"))
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("doc_id").combine_chunks().to_batches()[0]
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    block, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    jaccard = _pairwise_jaccard(tile["text"], left, right, similarity.shingle_words)
    is_linked = (jaccard >= similarity.threshold) & (left[:, None] != right)
    if is_linked.any():
        anchors = (
            tile["anchors"].flatten().fill_null(-1).to_numpy().reshape(len(tile), -1)
        )
        is_linked &= _is_first_collision(cell, anchors[left], anchors[right])
    if not is_linked.any():
        return _TILE_RESULT_SCHEMA.empty_table()

    jaccard *= is_linked
    links, match_idx = np.zeros((2, len(tile)), np.int64)
    best_jaccard = np.zeros(len(tile))
    for rows, columns, scores in ((left, right, jaccard), (right, left, jaccard.T)):
        links[rows] = (scores > 0) @ copies[columns]
        best_jaccard[rows], match_idx[rows] = (
            scores.max(axis=1),
            columns[scores.argmax(axis=1)],
        )
    src, dst = is_linked.nonzero()
    roots = _find_component_roots(nodes, left[src], right[dst])
    mask = links > 0
    columns = [
        nodes[mask],
        roots[mask],
        links[mask],
        best_jaccard[mask],
        tile["doc_id"].take(match_idx[mask]),
    ]
    return pa.table(columns, schema=_TILE_RESULT_SCHEMA)


def _is_first_collision(cell: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each pair of anchor lists, whether their first shared bucket belongs to ``cell``."""
    collisions = left[:, None, :] == np.where(right < 0, -2, right)
    return collisions.any(axis=2) & np.take_along_axis(
        left == cell, collisions.argmax(axis=2), axis=1
    )


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes and two arrays of sorted, distinct (shingle index, text index) pairs."""
    hashes, offsets = TokenizedTexts(texts).ngrams(shingle_words)
    distinct_hashes, shingle_idx = np.unique(hashes, return_inverse=True)
    entries = np.sort(
        shingle_idx * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    return distinct_hashes, *np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(texts)
    )


def _pairwise_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the shingle sets of the left and right texts."""
    _, shingle_idx, text_idx = _shingle_sets(texts, shingle_words)
    sizes = np.bincount(text_idx)
    intersection = np.zeros((len(left), len(right)))
    for incidence in _shared_incidence_matrices(shingle_idx, text_idx, len(texts)):
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _shared_incidence_matrices(
    shingle_idx: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> Iterator[np.ndarray]:
    """Yield the text-by-shingle incidence matrix in column chunks, omitting shingles found in only one text."""
    is_shared = np.bincount(shingle_idx) > 1
    mask = is_shared[shingle_idx]
    column_idx = (np.cumsum(is_shared) - 1)[shingle_idx[mask]]
    text_idx = text_idx[mask]
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, num_columns - start)
        part = slice(*np.searchsorted(column_idx, [start, start + width]))
        incidence = np.zeros((num_texts, width), np.float32)
        incidence[text_idx[part], column_idx[part] - start] = 1
        yield incidence


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. ``src`` and ``dst`` index into ``nodes``."""
    node_ids, rank = np.unique(nodes, return_inverse=True)
    src = rank[src]
    dst = rank[dst]
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return node_ids[root[rank]]
