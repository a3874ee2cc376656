"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Each stage consumes the full output of the previous stage and is materialized as Parquet before the next runs.
Every stage except the last preserves its input columns, including any extra ones.
"""

import argparse
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from ticketlake.llm.jaccard_join import drop_near_duplicates
from ticketlake.llm.mixing import mix_sources
from ticketlake.llm.quality import drop_low_quality, fit_quality
from ticketlake.llm.queries import packing_plan, read_table
from ticketlake.llm.secret_scan import redact_secrets
from ticketlake.session import session_builder
from ticketlake.workspace import materialize, set_local_scratch_folder

set_local_scratch_folder(tempfile.gettempdir())


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including null and blank texts."""
    return drop_low_quality(docs, fit_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each row appears at most twice and keeps its original ID."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row's tokens to 2,048-token sequences. A row sampled twice is packed twice."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packing plan")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
