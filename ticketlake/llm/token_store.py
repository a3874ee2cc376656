"""Store token ids in binary shards with random access to individual documents.

Each document is compressed as a separate zstandard frame. Short documents compress poorly on their
own, so all frames share a dictionary trained on serialized id arrays. A store is a folder containing:

- ``dictionary.zdict``: the shared compression dictionary;
- ``shard-NNNNNN.bin``: ``MAGIC``, the dictionary's SHA-256, then frames in ascending ``doc_id`` order;
- ``index/``: Parquet with each document's shard, byte offset, byte length and token count;
- ``manifest.json``, written last: the dictionary's hash, the id dtype, and each shard's token offset.
"""

import hashlib
import json
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, octet_length, pmod, xxhash64

from ticketlake.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from ticketlake.llm.columns import get_shuffle_partitions
from ticketlake.llm.files import new_file, create_empty_folder, open_file, read_ranges
from ticketlake.llm.ordering import find_range_index, compute_range_starts
from ticketlake.llm.tokens import ID_TYPE, Vocabulary, encode_batches, make_task_encoder
from ticketlake.sources.filesystem import Folder

MAGIC = b"TOKZDIC1"
DICTIONARY_BYTES = 112 << 10
SAMPLE_DOCUMENTS = 2048
SHORT_TEXT_BYTES = 8192

_INDEX_SCHEMA = "doc_id long, shard int, offset long, n_bytes long, n_tokens long, tokens_before long"
_COMPRESSION_LEVEL = 3
_TOKENS_PER_BATCH = 1 << 20
# Minimum input for zstandard's trainer. Below this, a dictionary costs more space than it saves.
_MIN_SAMPLES, _MIN_SAMPLE_BYTES = 16, 16 << 10


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shards: int | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize every row of ``docs`` and write a new store with up to ``shards`` shard files.

    The dictionary is trained on at most ``sample_documents`` texts of up to ``SHORT_TEXT_BYTES``;
    the sample only affects file size. A null or empty text is encoded as just the end id. Duplicate
    rows are kept, null ids sort last, extra columns are ignored, and empty input gives an empty store.
    """
    folder = create_empty_folder(docs.sparkSession, folder)
    texts = docs.select(col("doc_id").cast("long"), "text")
    id_type = np.dtype("<u2") if vocabulary.highest_id() < 1 << 16 else ID_TYPE
    dictionary = _train_dictionary(texts, vocabulary, id_type, sample_documents)
    checksum = hashlib.sha256(dictionary)
    with new_file(f"{folder}/dictionary.zdict") as stream:
        stream.write(dictionary)

    range_starts = compute_range_starts(texts, shards or get_shuffle_partitions(docs))
    frames = _tokenize_and_compress(texts, vocabulary, id_type, dictionary).withColumn(
        "shard", find_range_index(range_starts)
    )
    sorted_frames = frames.repartitionById(
        len(range_starts), "shard"
    ).sortWithinPartitions(asc_nulls_last("doc_id"), "n_tokens", "frame")
    _write_shards(sorted_frames, folder, MAGIC + checksum.digest()).write.parquet(
        f"{folder}/index"
    )

    shard_tokens = dict(
        _read_index(docs.sparkSession, folder)
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    manifest = {
        "dictionary_sha256": checksum.hexdigest(),
        "id_type": id_type.str,
        "end_id": vocabulary.end_id,
        "shard_starts": list(
            accumulate(
                (shard_tokens.get(shard, 0) for shard in range(len(range_starts))),
                initial=0,
            )
        ),
    }
    with new_file(f"{folder}/manifest.json") as stream:
        stream.write(json.dumps(manifest).encode())


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, n_bytes, ids)`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's global token offset in the store, ``n_bytes`` is its size on disk,
    and ``ids`` are little-endian unsigned 32-bit integers. Only the requested frames are decompressed.
    A corrupt frame, or a shard written with a different dictionary, raises an error.
    """
    folder = Folder(spark, folder).uri()
    with open_file(f"{folder}/manifest.json") as stream:
        manifest = json.loads(stream.read())
    with open_file(f"{folder}/dictionary.zdict") as stream:
        dictionary = stream.read()
    checksum = hashlib.sha256(dictionary).digest()
    if checksum.hex() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"{folder}/dictionary.zdict is not the dictionary of this store"
        )

    def read_token_ids(
        entries: pa.RecordBatch, decompressor: zstandard.ZstdDecompressor
    ) -> np.ndarray:
        shards, offsets, lengths = (
            entries[name].to_pylist() for name in ("shard", "offset", "n_bytes")
        )
        frames = read_ranges(
            zip((_shard_uri(folder, shard) for shard in shards), offsets, lengths)
        )
        return np.frombuffer(
            b"".join(map(decompressor.decompress, frames)), manifest["id_type"]
        ).astype(ID_TYPE)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        shard_starts = np.array(manifest["shard_starts"])
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                _check_header(_shard_uri(folder, shard), MAGIC + checksum)
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(batch["n_tokens"]) // _TOKENS_PER_BATCH)
                )
                + 1
            )
            for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
                entries = batch[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": entries["doc_id"],
                        "start": shard_starts[entries["shard"].to_numpy()]
                        + entries["tokens_before"].to_numpy(),
                        "n_tokens": entries["n_tokens"],
                        "n_bytes": entries["n_bytes"],
                        "ids": to_binary_array(
                            read_token_ids(entries, decompressor),
                            lengths_to_offsets(entries["n_tokens"].to_numpy()),
                        ),
                    }
                )

    index = _read_index(spark, folder)
    if doc_ids is not None:
        index = index.join(
            doc_ids.select("doc_id").distinct(), "doc_id"
        ).sortWithinPartitions("shard", "offset")
    return index.mapInArrow(
        read_partition,
        "doc_id long, start long, n_tokens long, n_bytes long, ids binary",
    )


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _check_header(uri: str, expected_header: bytes) -> None:
    if list(read_ranges([(uri, 0, len(expected_header))])) != [expected_header]:
        raise ValueError(f"{uri} was not written with the dictionary of this store")


def _train_dictionary(
    texts: DataFrame, vocabulary: Vocabulary, id_type: np.dtype, sample_size: int
) -> bytes:
    sample_modulus = max(1, texts.count() // sample_size)
    short_texts = texts.filter(octet_length("text").between(1, SHORT_TEXT_BYTES))
    sample = (
        short_texts.select("text")
        .filter(pmod(xxhash64("text"), lit(sample_modulus)) == 0)
        .distinct()
    )
    batches = sample.orderBy(xxhash64("text")).limit(sample_size).toArrow().to_batches()
    encoded_docs = [
        ids[start:end].astype(id_type).tobytes()
        for _, ids, offsets in encode_batches(batches, vocabulary)
        for start, end in pairwise(offsets)
    ]
    total_bytes = sum(map(len, encoded_docs))
    if len(encoded_docs) < _MIN_SAMPLES or total_bytes < _MIN_SAMPLE_BYTES:
        return b""
    return zstandard.train_dictionary(
        min(DICTIONARY_BYTES, total_bytes // 16),
        encoded_docs,
        k=256,
        d=6,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


def _tokenize_and_compress(
    texts: DataFrame, vocabulary: Vocabulary, id_type: np.dtype, dictionary: bytes
) -> DataFrame:
    encode = make_task_encoder(texts.sparkSession, vocabulary)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
        )
        for rows, ids, offsets in encode(batches):
            downcast_ids = ids.astype(id_type)
            frames = [
                compressor.compress(downcast_ids[start:end].tobytes())
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "frame": pa.array(frames, pa.binary()),
                }
            )

    return texts.mapInArrow(
        compress_partition, "doc_id long, n_tokens long, frame binary"
    )


def _write_shards(sorted_frames: DataFrame, folder: str, header: bytes) -> DataFrame:
    """Write the shards and return their index rows. Each partition must hold one shard's sorted frames."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with new_file(_shard_uri(folder, first_batch["shard"][0].as_py())) as stream:
            stream.write(header)
            tokens_written = 0
            for batch in chain([first_batch], batches):
                data, byte_offsets = flatten_bytes(batch["frame"])
                token_offsets = tokens_written + lengths_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": batch["shard"],
                        "offset": stream.tell() + byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "n_tokens": batch["n_tokens"],
                        "tokens_before": token_offsets[:-1],
                    }
                )
                stream.write(data)
                tokens_written = token_offsets[-1]

    return sorted_frames.mapInArrow(write_partition, _INDEX_SCHEMA)
