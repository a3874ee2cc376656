"""Tests that jobs produce the same results as a failure-free run when workers crash mid-task.

The shared test session does not retry tasks, so these jobs run in a separate process with their own session.
"""

import multiprocessing
import os
import random
import uuid
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from ticketlake.llm import files, jaccard_join, mixing, queries, token_store, warc
from ticketlake.llm.tokens import Vocabulary
from ticketlake.session import session_builder
from ticketlake.workspace import materialize, run_concurrently, create_scratch_folder


def stored_tokens(docs: DataFrame) -> DataFrame:
    folder = create_scratch_folder(docs.sparkSession, "tokens")
    token_store.write_token_store(
        docs, folder, Vocabulary.load("word_bpe_49k.json", end_id=1)
    )
    return token_store.read_token_store(docs.sparkSession, folder)


def archived(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    crawl_folder = create_scratch_folder(spark, "crawl")
    output_folder = create_scratch_folder(spark, "archives")
    warc.write_archives(docs.toDF("page_id", "html", "url"), crawl_folder)
    warc.deduplicate_archives(warc.read_headers(spark, crawl_folder), output_folder)
    return warc.read_headers(spark, output_folder).select(
        "page_id", "record_type", "payload_digest"
    )


JOBS = {
    "token_store": stored_tokens,
    "archives": archived,
    "jaccard_join": jaccard_join.jaccard_join,
    "mix": mixing.plan_mix,
    "packing": queries.packing_plan,
}


def calm_and_troubled_runs(folder: Path) -> list[dict[str, list]]:
    spark_conf = {
        "spark.ui.enabled": False,
        "spark.sql.shuffle.partitions": 2,
        "spark.checkpoint.dir": str(folder),
    }
    spark = (
        session_builder("recovery-tests")
        .master("local[6,3]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    texts = [generate_text(random.Random(seed), 150) for seed in range(120)]
    rows = [
        (i, texts[i % 120] + " more" * (i // 150), "abc"[i % 3]) for i in range(200)
    ]
    docs = materialize(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2), "documents"
    )

    def run_jobs(docs: DataFrame) -> dict[str, list]:
        return dict(
            zip(
                JOBS,
                run_concurrently(
                    spark, lambda job: collect_sorted_rows(job(docs)), JOBS.values()
                ),
            )
        )

    def crash_on_attempt(attempt: int, phase: str) -> None:
        task_context = TaskContext.get()
        if task_context and task_context.attemptNumber() == attempt:
            (folder / f"{phase}.{uuid.uuid4().hex}.death").touch()
            os._exit(1)

    def read_and_crash(batches):
        for batch in batches:
            yield batch
            crash_on_attempt(0, "reading")

    @contextmanager
    def write_and_crash(uri: str):
        with files.new_file(uri) as stream:
            yield stream
            crash_on_attempt(0, "writing")
        crash_on_attempt(1, "published")

    baseline_results = run_jobs(docs)
    token_store.new_file = warc.new_file = write_and_crash
    retried_results = run_jobs(docs.mapInArrow(read_and_crash, docs.schema))
    spark.stop()
    return [baseline_results, retried_results]


@pytest.fixture(scope="module")
def runs(tmp_path_factory) -> list[dict[str, list]]:
    folder = tmp_path_factory.mktemp("recovery")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results = pool.submit(calm_and_troubled_runs, folder).result()
    assert {marker.name.partition(".")[0] for marker in folder.glob("*.death")} == {
        "reading",
        "writing",
        "published",
    }
    return results


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_results(runs, job):
    baseline_results, retried_results = runs
    assert (
        retried_results[job] == baseline_results[job]
        and len(baseline_results[job]) == 200
    )
