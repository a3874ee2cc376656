import random
from collections import Counter

from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from ticketlake.workspace import materialize


def make_documents_with_lengths(spark, rows: list[tuple]):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(1)
    clean_rows = [(i, generate_text(rng, 120), "abc"[i % 3]) for i in range(150)]
    junk_rows = [(200 + i, " | ".join(words(rng, 90)), "a") for i in range(10)]
    duplicate_rows = [
        (300, clean_rows[0][1], "b"),
        (301, clean_rows[1][1] + " and more", "b"),
    ]
    # This password is a fake test value.
    secret_row = (400, generate_text(rng, 60) + " password=hunter2hunter2 end", "a")
    docs = input_df = make_documents_with_lengths(
        spark, [*clean_rows, *junk_rows, *duplicate_rows, secret_row]
    )
    stage_outputs = []
    for name, stage in STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, ""), name)
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    assert sorted(row.doc_id for row in filtered) == [*range(150), 300, 301, 400]
    assert sorted(row.doc_id for row in deduplicated) == [*range(150), 400]
    expected_texts = {row[0]: row[1] for row in clean_rows} | {
        400: secret_row[1].replace("password=hunter2hunter2", "[REDACTED]")
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(
        row.n_chars == len(row.text) and row.text == expected_texts[row.doc_id]
        for row in mixed
    )
    source_counts = Counter(row.source for row in mixed)
    assert (
        source_counts["a"] == 102
        and abs(source_counts["b"] - 2 * source_counts["c"]) <= 2
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_each_stage_handles_edge_case_rows(spark):
    docs = make_documents_with_lengths(spark, make_edge_case_rows())
    results = {name: stage(spark, docs, "") for name, stage in STAGES}

    def select_doc_ids(stage_name: str):
        return results[stage_name].select("doc_id")

    assert_rows_equal(
        select_doc_ids("quality_classifier"), zip([9003, 9004, 9005, 9005, 9005, None])
    )
    assert_rows_equal(
        select_doc_ids("jaccard_join"), zip([9000, 9003, 9004, 9005, 9005, None])
    )
    assert_rows_equal(results["secret_scan"], docs.collect())
    assert_rows_equal(
        results["source_mix"].filter("source = 'b'").select("doc_id"), zip([9005, 9005])
    )
    assert_rows_equal(
        results["best_fit_packing"].filter("piece = 0").select("doc_id"),
        [row[:1] for row in make_edge_case_rows()],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_with_lengths(spark, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run(spark, str(tmp_path)).isEmpty()
