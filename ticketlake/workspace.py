"""Job utilities for scratch folders that survive executor loss and for concurrent Spark actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")
_local_folder: str | None = None


def set_local_scratch_folder(folder: str) -> None:
    """Set the scratch folder for local sessions with no checkpoint folder. Intended for entry points."""
    global _local_folder
    _local_folder = folder


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    is_local_mode = sc.master.partition("[")[0] == "local"
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and is_local_mode:
        folder = _local_folder
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared checkpoint folder, kept until the JVM exits."""
    return TemporaryFolder(spark, _get_checkpoint_folder(spark), purpose).path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives accurate sizes for join planning.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _get_checkpoint_folder(spark), purpose)
    _scoped_temp_folders.get([]).append(folder)
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """On exit, delete the data ``materialize`` wrote in this block. Required for long-running jobs."""
    token = _scoped_temp_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_temp_folders.get():
            folder.remove_early()
        _scoped_temp_folders.reset(token)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
