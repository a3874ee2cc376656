"""Test tokenization, the token store and sequence packing against full-text tokenizer output."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from ticketlake.llm import queries, tokens
from ticketlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_chunks,
)
from ticketlake.llm.token_store import read_token_store, write_token_store
from ticketlake.llm.tokens import Vocabulary, encode_batches

WORD_BPE = Vocabulary.load("word_bpe_49k.json", 1)
BYTE_BPE = Vocabulary.load("byte_bpe_50k.json", 0)


def reference_token_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4").tobytes()
        for encoding in encodings
    ]


def encode_to_bytes(vocabulary: Vocabulary, *batches: list[str | None]) -> list[bytes]:
    encoded_batches = encode_batches(
        (pa.record_batch({"text": pa.array(batch, pa.string())}) for batch in batches),
        vocabulary,
    )
    return [
        ids[start:end].tobytes()
        for _, ids, offsets in encoded_batches
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE], ids=["word", "byte"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 1000)
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r..,,'!7aZsΣİéß한語😀\x00\x1c\x85\xa0\u0301\u2003\u3000\ufeff",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)]
    assert encode_to_bytes(
        vocabulary, texts[:2000], [None, ""], texts[2000:]
    ) == reference_token_ids(vocabulary, [*texts[:2000], None, "", *texts[2000:]])


def test_cross_word_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(BYTE_BPE.definition)
    tokenizer.normalizer = normalizers.Strip()
    vocabulary = Vocabulary(tokenizer.to_str(), 0)
    assert encode_to_bytes(vocabulary, [" one two. ", None]) == reference_token_ids(
        vocabulary, [" one two. ", None]
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    return [
        (i, generate_text(rng, rng.randint(5, 90)), "a")
        for i in rng.sample(range(-500, 2000), 600)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("token store")
    write_token_store(documents(spark, rows), str(store_dir), WORD_BPE, shards=4)
    return store_dir


def test_token_store_round_trips_documents_in_id_order(spark, rows, store):
    stored_df = read_token_store(spark, str(store))
    assert_rows_equal(
        stored_df.select("doc_id", "ids"),
        zip((r[0] for r in rows), reference_token_ids(WORD_BPE, [r[1] for r in rows])),
    )
    sorted_rows = stored_df.orderBy("start").drop("ids").collect()
    assert [row.doc_id for row in sorted_rows] == sorted(
        (r[0] for r in rows), key=lambda i: (i is None, i)
    )
    assert [row.start for row in sorted_rows] == list(
        accumulate((row.n_tokens for row in sorted_rows[:-1]), initial=0)
    )
    assert len(list(store.glob("shard-*.bin"))) == 4


def test_index_lookup_returns_requested_documents(spark, rows, store):
    doc_ids_df = spark.createDataFrame(
        [(rows[7][0],), (rows[7][0],), (rows[300][0],), (123456,)], "doc_id long"
    )
    actual_df = read_token_store(spark, str(store), doc_ids_df).select("doc_id", "ids")
    assert_rows_equal(
        actual_df,
        [
            (row[0], *reference_token_ids(WORD_BPE, [row[1]]))
            for row in (rows[7], rows[300])
        ],
    )


def test_compression_dictionary_shrinks_short_documents_and_is_validated(
    spark, rows, store, tmp_path
):
    def sum_short_doc_bytes(store_dir) -> int:
        return sum(
            row.n_bytes
            for row in read_token_store(spark, str(store_dir))
            .filter("doc_id < 9000")
            .collect()
        )

    write_token_store(
        documents(spark, rows), str(tmp_path), WORD_BPE, shards=4, sample_documents=1
    )
    assert sum_short_doc_bytes(store) < 0.8 * sum_short_doc_bytes(tmp_path)
    (tmp_path / "shard-000001.bin").write_bytes(
        (store / "shard-000001.bin").read_bytes()
    )
    with pytest.raises(PythonException, match="was not written with the dictionary"):
        sum_short_doc_bytes(tmp_path)
    (tmp_path / "dictionary.zdict").write_bytes(
        (store / "dictionary.zdict").read_bytes()
    )
    with pytest.raises(ValueError, match="is not the dictionary"):
        sum_short_doc_bytes(tmp_path)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), WORD_BPE)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), WORD_BPE)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_matches_linear_search_under_all_capacity_limits(rule):
    lengths = (
        np.random.default_rng(3).integers(1, 65, 300) // np.tile([1, 1, 8], 100) + 1
    )
    config = PackingConfig(
        tokens=128, documents=4, attention=4096, weights=(1, 0.5, 2), rule=rule
    )
    limits = (128, 4, 4096)
    capacities = []
    expected = {}
    for chunk_idx in sorted(range(300), key=lambda i: -lengths[i]):
        demand = [
            cost / limit
            for cost, limit in zip(
                (lengths[chunk_idx], 1, min(lengths[chunk_idx] ** 2, 4096)), limits
            )
        ]
        candidates = []
        for sequence_id, capacity in enumerate(capacities):
            residual = [a - b for a, b in zip(capacity, demand)]
            if min(residual) >= 0:
                score_vector = residual if rule == "norm" else demand
                candidates.append(
                    (
                        sum(
                            w * a * b
                            for w, a, b in zip(config.weights, residual, score_vector)
                        ),
                        sequence_id,
                    )
                )
        if not candidates:
            capacities.append([1, 1, 1])
        sequence_id = min(candidates)[1] if candidates else len(capacities) - 1
        expected[chunk_idx] = sequence_id, 128 - 128 * capacities[sequence_id][0]
        capacities[sequence_id] = [
            a - b for a, b in zip(capacities[sequence_id], demand)
        ]
    assert list(zip(*pack_best_fit(lengths, config))) == [
        expected[chunk_idx] for chunk_idx in range(300)
    ]


def reference_chunks(doc_id: int | None, ids: bytes, max_tokens: int) -> list[tuple]:
    n_tokens = len(ids) // 4
    spans = pairwise(
        [0, *range(n_tokens % max_tokens or max_tokens, n_tokens + 1, max_tokens)]
    )
    return [
        (doc_id, chunk_idx, start, end - start, ids[4 * start : 4 * end])
        for chunk_idx, (start, end) in enumerate(spans)
    ]


def group_by_sequence(packed_rows: list, max_tokens: int) -> dict:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(chunk.length for chunk in sequences[row.sequence_id])
            <= max_tokens - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_packed_sequences_contain_each_token_exactly_once(spark, rows):
    chunks_df = chunk_documents(documents(spark, rows), BYTE_BPE, max_tokens=256)
    packed_df = pack_chunks(
        chunks_df.withColumns({"offset": chunks_df.piece, "pool": chunks_df.piece}),
        PackingConfig(256, 3),
        500,
    )
    token_ids = reference_token_ids(BYTE_BPE, [row[1] for row in rows])
    expected_chunks = [
        chunk
        for row, ids in zip(rows, token_ids)
        for chunk in reference_chunks(row[0], ids, 256)
    ]
    assert_rows_equal(packed_df.select(chunks_df.columns), expected_chunks)
    sequences = group_by_sequence(packed_df.collect(), 256)
    assert max(map(len, sequences.values())) == 3
    expected_sequences = [
        (sequence_id, b"".join(row.ids for row in chunks))
        for sequence_id, chunks in sequences.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected_sequences
    )


def test_packing_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_chunks(chunk_documents(documents(spark, []), BYTE_BPE)).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_best_fit(np.array([9]), PackingConfig(8))


def test_sample_corpus_is_stored_and_packed_efficiently(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    texts = [doc.text for doc in docs]
    expected_checksums = [
        (doc.doc_id, zlib.crc32(ids))
        for doc, ids in zip(docs, reference_token_ids(WORD_BPE, texts))
    ]
    assert_rows_equal(
        queries.stored_tokens(spark, small_dir).select("doc_id", "ids_crc32"),
        expected_checksums,
    )

    tokenized_docs = zip(docs, reference_token_ids(BYTE_BPE, texts))
    chunks = [
        chunk
        for doc, ids in tokenized_docs
        for chunk in reference_chunks(doc.doc_id, ids, 2048)
    ]
    packed_df = queries.packed_pieces(spark, small_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        len(group_by_sequence(packed_df.collect(), 2048))
        <= 1.02 * sum(chunk[3] for chunk in chunks) / 2048 + 1
    )
