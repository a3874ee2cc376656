"""MinHash fingerprints: compact, storable signatures for comparing texts and finding near duplicates.

A fingerprint depends only on the text, so fingerprints are comparable across runs and corpora.
Identical texts have identical fingerprints, and a null text is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    lit,
    sequence,
    struct,
    substring,
)

from ticketlake.llm.band_join import BLOCK_TEXTS, BandJoin
from ticketlake.llm.columns import let
from ticketlake.llm.minhash import VALUE_BYTES, Banding, SimilarityConfig, signature

PERMUTATIONS = 128


def fingerprint(
    text: Column, shingle_words: int = SimilarityConfig.shingle_words
) -> Column:
    """Return a 512-byte MinHash signature of the full text, regardless of its length."""
    return signature(text, PERMUTATIONS, shingle_words)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SimilarityConfig.shingle_words
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one."""
    return docs.withColumn("fingerprint", fingerprint(col("text"), shingle_words))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Return the fraction of MinHash values that match between two fingerprints.

    This estimates the Jaccard similarity of the texts' shingles, with a standard error under 0.045.
    """

    def find_matching_positions(pair: Column) -> Column:
        positions = sequence(lit(1), lit(PERMUTATIONS * VALUE_BYTES), lit(VALUE_BYTES))
        return F.filter(
            positions,
            lambda pos: substring(pair[0], pos, VALUE_BYTES)
            == substring(pair[1], pos, VALUE_BYTES),
        )

    return array_size(let(array(left, right), find_matching_positions)) / PERMUTATIONS


def find_closest_matches(
    fingerprinted: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``(doc_id, copy_of, match_id, jaccard)`` for each ``(doc_id, text, fingerprint)`` row.

    ``copy_of`` is the smallest id with identical text. ``match_id`` identifies the most similar
    non-identical text, with ties broken by the smaller id, and is null if none reaches the threshold.
    Candidates come from a band join on the stored fingerprints; ``jaccard`` is then computed from the
    texts. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    banding = Banding.for_recall(similarity, PERMUTATIONS)
    band_join = BandJoin.of(
        fingerprinted, col("fingerprint"), banding, similarity, block_texts
    )
    sort_key = struct(-col("jaccard"), col("match_id").isNull(), "match_id", "jaccard")
    closest = (
        band_join.verify_all().groupBy("node").agg(F.min(sort_key).alias("closest"))
    )
    per_node = band_join.nodes.join(closest, "node", "left").select(
        "digest", col("doc_id").alias("copy_of"), "closest.match_id", "closest.jaccard"
    )
    return band_join.per_document(per_node).drop("digest")
