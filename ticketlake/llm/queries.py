"""Queries that run each corpus operator on a full table with production settings.

Each query takes a directory containing the ``documents``, ``labels``, ``embeddings`` and ``pages``
Parquet tables. Large outputs are reported as checksums so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from ticketlake.llm import (
    fingerprints,
    jaccard_join,
    knn_join,
    mixing,
    packing,
    quality,
    secret_scan,
    token_store,
    toxicity,
    warc,
)
from ticketlake.llm.tokens import Vocabulary
from ticketlake.workspace import create_scratch_folder

# Brute-force DuckDB reference query that the tests compare with ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts by kind, a digest of its rule findings, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_findings(secret_scan.ENTROPY_KIND),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding by quantised inner product, excluding itself."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", knn_join.quantize(col("embedding")).alias("vector")
    )
    return knn_join.top_inner_products(vectors_df, col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a model fitted to this corpus without labels."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and how many documents share 80% of its five-word shingles."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first exact duplicate and closest near-duplicate, matched by fingerprint."""
    return fingerprints.find_closest_matches(
        fingerprints.with_fingerprints(read_table(spark, data_dir, "documents"))
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, on the same scale as the ``toxic`` column of ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return toxicity.grade_severity(docs, toxicity.fit_severity(docs, labels_df))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    plan_df = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store in ``output_dir``, then read it back and summarise each document."""
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), output_dir, vocabulary
    )
    tokens_df = token_store.read_token_store(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "n_bytes"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files in ``output_dir``, then read them back and summarise each page."""
    raw_dir = create_scratch_folder(spark, "crawl")
    output_dir = output_dir or create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), raw_dir, level=1)
    warc.deduplicate_archives(warc.read_headers(spark, raw_dir), output_dir)
    return warc.resolve_revisits(warc.read_headers(spark, output_dir)).select(
        "page_id",
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence id and offset after packing into 2,048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Compute ``packed_pieces`` for the given documents, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(
        docs, Vocabulary.load("byte_bpe_50k.json", end_id=0)
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
