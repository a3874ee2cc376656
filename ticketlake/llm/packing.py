"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Each sequence has limits on token count, document count and attention cost (the sum of its chunks'
squared lengths). Chunks are processed longest first, and each is assigned to the open sequence that
satisfies all three limits with the least remaining capacity (based on Panigrahy et al., "Heuristics
for vector bin packing", 2011). Chunks are hash-partitioned into pools of bounded size, so each pool
reflects the corpus's length distribution and packs about as efficiently as a single global pool.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ticketlake.llm.arrays import to_binary_array, lengths_to_offsets, segment_indices
from ticketlake.llm.columns import get_shuffle_partitions
from ticketlake.llm.tokens import Vocabulary, make_task_encoder
from ticketlake.workspace import materialize

CHUNKS_PER_POOL = 16_384


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for choosing among sequences that fit a chunk.

    ``attention`` defaults to the cost of one full-length chunk; a chunk that exceeds it alone gets its
    own sequence. ``weights`` apply to tokens, documents and attention, each normalised by its capacity.
    ``rule`` minimises either the norm of the remaining capacity or its dot product with the chunk's
    demand vector.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], np.float64
        )


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int = PackingConfig.tokens
) -> DataFrame:
    """Tokenize and chunk documents into ``(doc_id, piece, start, length, ids)`` rows.

    ``ids`` holds little-endian unsigned 32-bit integers. Only documents longer than ``max_tokens`` are
    split, and only the first chunk can be shorter than that. A null or empty text yields just the
    end-of-document token. Duplicate rows are chunked independently, null ids are preserved, and other
    columns are ignored.
    """
    encode = make_task_encoder(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encode(batches):
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // max_tokens)
            doc_index = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_index = segment_indices(np.zeros_like(chunk_counts), chunk_counts)
            end = (
                token_counts[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * max_tokens
            )
            length = np.minimum(end, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    config: PackingConfig = PackingConfig(),
    chunks_per_pool: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, overwriting those columns if present.

    ``length`` must be between 1 and the token capacity. Other columns are passed through, so drop
    unneeded ones first. Ties in length are broken by input order. Empty input returns no rows.
    """
    input_df = chunks.drop("sequence_id", "offset")
    indexed_df = input_df.select(
        monotonically_increasing_id().alias("number"), struct("*").alias("piece")
    )
    staged_df = materialize(indexed_df, "pieces")
    num_pools = max(1, -(-staged_df.count() // chunks_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        pool_chunks = pool["piece"].combine_chunks()
        sequence_index, offset = pack_best_fit(
            pool_chunks.field("length").to_numpy(), config
        )
        sequence_id = sequence_index * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {"piece": pool_chunks, "sequence_id": sequence_id, "offset": offset}
        )

    schema = staged_df.select(
        "piece", *(col("number").alias(name) for name in ("sequence_id", "offset"))
    ).schema
    pooled_df = staged_df.withColumn(
        "pool", pmod(xxhash64("number"), lit(num_pools)).cast("int")
    )
    partitioned_df = pooled_df.repartitionById(
        min(num_pools, get_shuffle_partitions(chunks)), "pool"
    )
    return (
        partitioned_df.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build ``(sequence_id, doc_ids, lengths, ids)`` training rows from packed chunks that include ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool, returning each chunk's zero-based sequence index and its offset in that sequence."""
    if ((lengths < 1) | (lengths > config.tokens)).any():
        raise ValueError(f"piece lengths must lie between 1 and {config.tokens}")
    limits = config.limits()
    scale = np.array(config.weights) / limits**2
    demands = np.minimum(lengths[:, None] ** np.array([1.0, 0.0, 2.0]), limits)
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_index, offset = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_index in np.argsort(-lengths, kind="stable").tolist():
        demand = demands[chunk_index]
        target = num_sequences
        (candidates,) = (free_capacity[0, :num_sequences] >= demand[0]).nonzero()
        if len(candidates):
            remaining = free_capacity.take(candidates, axis=1) - demand[:, None]
            slack = (
                scale @ (remaining * remaining)
                if config.rule == "norm"
                else (scale * demand) @ remaining
            )
            slack[np.minimum(remaining[1], remaining[2]) < 0] = np.inf
            best_fit = slack.argmin()
            if slack[best_fit] < np.inf:
                target = int(candidates[best_fit])
        num_sequences += target == num_sequences
        sequence_index[chunk_index], offset[chunk_index] = (
            target,
            config.tokens - free_capacity[0, target],
        )
        free_capacity[:, target] -= demand
    return sequence_index, offset
