"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

There are no false positives, since each link is verified on the full sets of 64-bit n-gram hashes. A
class is a connected component of linked documents, identified by its smallest ``doc_id``.

Null, empty and blank texts form one class. Duplicate rows count as separate documents, a class id is
null only if all its members have null ids, and empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from ticketlake.llm.band_join import BLOCK_TEXTS, ROW_KEY, BandJoin, row_key
from ticketlake.llm.minhash import Banding, SimilarityConfig, signature
from ticketlake.operators.components import component_labels
from ticketlake.operators.joins import skew_join
from ticketlake.workspace import materialize

MAX_PERMUTATIONS = 192


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)`` for each row, where ``n_links`` counts the other rows it matches."""
    band_join = _build_band_join(docs, similarity, block_texts)
    tile_results = materialize(
        band_join.verify_all().select("node", "root", "links"), "findings"
    )
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = _with_component_labels(
        band_join.nodes, component_labels(tile_results.select("node", "root"))
    )
    labelled = materialize(labelled.join(link_counts, "node", "left"), "classes")
    class_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    per_node = skew_join(labelled, class_ids, "component").select(
        "digest", "class_id", n_links.alias("n_links")
    )
    return band_join.per_document(per_node).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each class, preserving all columns.

    The classes are the same as in ``jaccard_join``. Link counts are not needed here, so documents that
    are already connected are not compared, and a large cluster of near duplicates has linear cost.
    """
    band_join = _build_band_join(docs, similarity, block_texts)
    labels = materialize(
        component_labels(band_join.verify_adjacent().select("node", "root")),
        "components",
    )
    edges = band_join.verify_rest(labels).select("node", "root")
    for endpoint in edges.columns:
        edges = _relabel_column(edges, endpoint, labels)
    labelled = _relabel_column(
        _with_component_labels(band_join.nodes, labels),
        "component",
        component_labels(edges),
    )
    canonical_keys = labelled.groupBy("component").agg(
        F.min(struct("position", "digest")).alias("first")
    )
    keyed_docs = docs.select(*row_key(), struct("*").alias("document"))
    canonical_docs = keyed_docs.join(
        materialize(canonical_keys.select("first.*"), "keepers"), ROW_KEY, "left_semi"
    )
    return canonical_docs.dropDuplicates(ROW_KEY).select("document.*")


def _build_band_join(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> BandJoin:
    banding = Banding.for_recall(similarity, MAX_PERMUTATIONS)
    minhash = signature(
        col("text"), banding.bands * banding.rows, similarity.shingle_words
    )
    return BandJoin.of(docs, minhash, banding, similarity, block_texts)


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _relabel_column(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_join(df, labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, coalesce("label", column)).drop("label")
