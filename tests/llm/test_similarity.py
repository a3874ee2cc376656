"""Tests for the Jaccard join and fingerprint matching against an all-pairs comparison of shingle sets."""

import random
from dataclasses import dataclass

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, words
from ticketlake.llm import queries
from ticketlake.llm.band_join import BandJoin
from ticketlake.llm.fingerprints import (
    find_closest_matches,
    fingerprint,
    estimate_jaccard,
    with_fingerprints,
)
from ticketlake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from ticketlake.llm.minhash import Banding, SimilarityConfig
from ticketlake.operators.components import component_labels


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


@dataclass
class GroundTruth:
    rows: list[tuple]

    def __post_init__(self):
        shingle_sets = [shingles(row[1]) for row in self.rows]
        self.links = [
            {
                j: score
                for j, right in enumerate(shingle_sets)
                if i != j and (score := jaccard(left, right)) >= 0.8
            }
            for i, left in enumerate(shingle_sets)
        ]
        self.first = {}
        for root in sorted(
            range(len(shingle_sets)), key=lambda i: id_order(self.rows[i][0])
        ):
            stack = [root]
            while stack:
                if (i := stack.pop()) not in self.first:
                    self.first[i] = root
                    stack += self.links[i]

    def joined(self) -> list[tuple]:
        return [
            (row[0], self.rows[self.first[i]][0], len(self.links[i]))
            for i, row in enumerate(self.rows)
        ]


def replace_random_words(
    rng: random.Random, base: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(base)), num_edits)
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(base)
    ]


@pytest.fixture(scope="module")
def truth() -> GroundTruth:
    rng = random.Random(1)
    cluster_base = words(rng, 150)
    prefix = words(rng, 70)
    chain_base = words(rng, 400)
    threshold_base = words(rng, 54)
    texts = [
        replace_random_words(rng, cluster_base, rng.randrange(5)) for _ in range(150)
    ]
    texts += [prefix + words(rng, rng.randint(4, 30)) for _ in range(60)]
    texts += [chain_base[start : start + 100] for start in range(0, 300, 8)]
    texts += [words(rng, rng.randint(1, 80)) for _ in range(50)]
    texts += [
        threshold_base,
        threshold_base[:44],
        threshold_base[11:],
        ["word"],
        ["word", ""],
    ]
    doc_ids = rng.sample(range(1000), len(texts))
    return GroundTruth(
        [(doc_id, " ".join(text), "a") for doc_id, text in zip(doc_ids, texts)]
        + make_edge_case_rows()
    )


def test_banding_maximizes_rows_per_band_for_target_recall():
    banding = Banding.for_recall(SimilarityConfig(), 192)
    assert banding == Banding(bands=31, rows=6)
    assert (
        Banding(30, 6).collision_chance(0.8) < 0.9999 <= banding.collision_chance(0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(SimilarityConfig(), 4)


def test_clusters_and_link_counts_match_ground_truth_across_blocks(spark, truth):
    assert_rows_equal(
        jaccard_join(documents(spark, truth.rows), block_texts=16), truth.joined()
    )


def test_deduplication_keeps_one_row_per_cluster(spark, truth):
    docs = documents(spark, truth.rows)
    deduped_df = drop_near_duplicates(docs, block_texts=4)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "source"),
        [truth.rows[i] for i in set(truth.first.values())],
    )


def test_dense_cluster_is_connected_with_linear_cost(spark):
    rng = random.Random(2)
    base = words(rng, 300)
    docs = documents(
        spark,
        [(i, " ".join(replace_random_words(rng, base, 1)), "a") for i in range(600)],
    )
    band_join = BandJoin.of(
        docs,
        fingerprint(col("text")),
        Banding(24, 5),
        SimilarityConfig(),
        block_texts=20,
    )
    matches_df = band_join.verify_adjacent().cache()
    assert matches_df.count() < 600 * 15
    assert band_join.verify_rest(
        component_labels(matches_df.select("node", "root"))
    ).isEmpty()
    matches_df.unpersist()


def test_texts_sharing_only_a_prefix_are_pruned_from_oversized_buckets(spark):
    rng = random.Random(4)
    prefix = words(rng, 150)
    texts = [" ".join(prefix + words(rng, 50)) for _ in range(1000)]
    docs = documents(
        spark, [(i, text, "a") for i, text in enumerate([*texts, f"{texts[0]} again"])]
    )
    band_join = BandJoin.of(
        docs,
        fingerprint(col("text")),
        Banding(24, 5),
        SimilarityConfig(),
        block_texts=20,
    )
    assert band_join.members.count() > 900
    assert band_join.places.filter("is_crowded").select("node").distinct().count() == 2
    assert_rows_equal(
        band_join.verify_all().select("match_id", "links"), [(0, 1), (1000, 1)]
    )


def test_closest_matches_equal_ground_truth(spark, truth):
    def build_expected_row(i: int) -> tuple:
        rows = truth.rows
        duplicate_indices = [
            j for j, row in enumerate(rows) if (row[1] or "") == (rows[i][1] or "")
        ]
        candidates = [
            (rows[j][0], score)
            for j, score in truth.links[i].items()
            if j not in duplicate_indices
        ]
        closest = min(
            candidates,
            key=lambda candidate: (-candidate[1], id_order(candidate[0])),
            default=(None, None),
        )
        return (
            rows[i][0],
            min((rows[j][0] for j in duplicate_indices), key=id_order),
            *closest,
        )

    matches_df = find_closest_matches(
        with_fingerprints(documents(spark, truth.rows)), block_texts=32
    )
    assert_rows_equal(matches_df, map(build_expected_row, range(len(truth.rows))))


def test_estimate_jaccard_approximates_exact_similarity(spark):
    rng = random.Random(3)
    bases = [words(rng, 200) for _ in range(100)]
    pairs = [
        (" ".join(base), " ".join(replace_random_words(rng, base, i)))
        for i, base in enumerate(bases)
    ]
    pairs += [
        (None, ""),
        ("a b", "a  b"),
        ("a b", "b a"),
        ("x" * 99 + "a", "x" * 99 + "b"),
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    estimates = [
        row[0]
        for row in df.select(
            estimate_jaccard(fingerprint(df.one), fingerprint(df.other))
        ).collect()
    ]
    errors = [
        estimate - jaccard(*map(shingles, pair))
        for estimate, pair in zip(estimates, pairs)
    ]
    assert estimates[-4:] == [1, 1, 0, 0]
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors)) / len(errors) < 0.015


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert jaccard_join(docs).isEmpty() and drop_near_duplicates(docs).isEmpty()
    assert find_closest_matches(with_fingerprints(docs)).isEmpty()


def test_jaccard_join_matches_ground_truth_on_sample_corpus(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.similar_documents(spark, small_dir), GroundTruth(rows).joined()
    )
