"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import assert_rows_equal
from ticketlake.sources.filesystem import Folder
from ticketlake.workspace import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    short_lived_intermediates,
)


def test_reading_missing_table_raises_unless_schema_is_given(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.read("nothing")
    assert lake.table("nothing").read(like=spark.range(5)).collect() == []


def test_table_supports_self_overwrite_and_standard_parquet_readers(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(2))
    for _ in range(3):
        assert table.replace(table.read().withColumn("id", col("id") + 1)) == 2
    assert_rows_equal(table.read(), [(3,), (4,)])
    assert_rows_equal(spark.read.parquet(table.path), [(3,), (4,)])
    assert_rows_equal(
        spark.read.parquet(table.path, recursiveFileLookup=True), [(3,), (4,)]
    )
    assert_rows_equal(pq.read_table(table.path), [(3,), (4,)])


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, lake, write):
    table = lake.table("numbers")
    table.replace(spark.range(2))
    failing_expr = when(col("id") < 99, col("id")).otherwise(
        raise_error("made-up fault")
    )
    with pytest.raises(Exception, match="made-up fault"):
        getattr(table, write)(
            spark.range(0, 100, 1, 4).select(failing_expr.alias("id")), "load"
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert not table.has_load("load")


def test_append_is_idempotent_per_load_id(spark, lake):
    table = lake.table("numbers")
    for i, load_id in enumerate(["a", "b", "a", "c"]):
        table.append(spark.range(i, i + 1), load_id)
    assert_rows_equal(table.read(), [(0,), (1,), (3,)])
    assert table.loads() == {"a", "b", "c"}


def test_partition_overwrite_preserves_files_in_other_partitions(spark, lake):
    def make_df(*rows):
        return spark.createDataFrame(rows, "month string, n int")

    table = lake.table("months")
    table.replace_partitions(
        make_df(("a", 1), ("b/c=d", 2), (None, 3), ("e", 4)), "month", []
    )
    files_before = table.read_partitions(["a"]).inputFiles()
    table.replace_partitions(make_df(("b/c=d", 5)), "month", ["b/c=d", None])
    assert_rows_equal(table.read(), [("a", 1), ("b/c=d", 5), ("e", 4)])
    assert table.read_partitions(["a"]).inputFiles() == files_before
    assert_rows_equal(
        spark.read.parquet(table.path), [(1, "a"), (5, "b/c=d"), (4, "e")]
    )
    with pytest.raises(ValueError, match="not partitioned by n"):
        table.append(make_df(("f", 6)), partition_by="n")


# The first two moves publish the layout and the commit manifest, the next four swap the partitions,
# and the last sets the load marker.
@pytest.mark.parametrize("moves_made", range(2, 7))
def test_interrupted_partition_swap_is_completed_on_next_read(
    spark, lake, monkeypatch, moves_made
):
    def make_df(n: int):
        return spark.range(0, 2, 1, 1).withColumn("n", lit(n))

    table = lake.table("numbers")
    original_move = Folder.move
    completed_moves = []
    table.replace_partitions(make_df(1), "id", [])

    def move_or_fail(*args) -> None:
        if len(completed_moves) == moves_made:
            raise OSError("made-up outage")
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Folder, "move", move_or_fail)
        table.replace_partitions(make_df(2), "id", ["0", "1"], "second")
    assert_rows_equal(lake.read("numbers"), [(0, 2), (1, 2)])
    assert table.has_load("second")


def test_two_writers_cannot_publish_the_same_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(Path(checkpoint_dir).name in file for file in df.inputFiles())
    assert df.count() == 3


def test_context_exit_removes_only_intermediates_created_in_scope(spark):
    def data_file_exists(df) -> bool:
        folder, _, name = df.inputFiles()[0].rpartition("/")
        return Folder(spark, folder).exists(name)

    outer_df = materialize(spark.range(3), "numbers")
    with short_lived_intermediates():
        scoped_df = materialize(spark.range(3), "numbers")
        assert data_file_exists(scoped_df)
    assert data_file_exists(outer_df) and not data_file_exists(scoped_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "anything"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]
