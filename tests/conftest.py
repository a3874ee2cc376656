import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import samples
from ticketlake.session import session_builder
from ticketlake.sources.filesystem import Folder
from ticketlake.sources.tables import Lakehouse

_OUTCOMES = pytest.StashKey[dict[str, Future]]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("ticketlake-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ticketlake.buckets", "3")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session config until the test ends."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def side_by_side(request) -> Callable:
    """Return a function that runs ``check`` concurrently for all selected parametrized cases of this test.

    Jobs on tiny tables spend most of their time waiting. The first case runs all the checks, and each case reports its own result.
    """

    def run_cases(check: Callable) -> None:
        futures = request.config.stash.setdefault(_OUTCOMES, {})
        if request.node.nodeid not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                futures |= {
                    case.nodeid: pool.submit(check, **case.callspec.params)
                    for case in cases
                }
        futures[request.node.nodeid].result()

    return run_cases


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def fail_next_commit(monkeypatch):
    """Return a function that makes a table's next commit fail after its data files are written."""

    def inject_failure(table: str) -> None:
        original_publish = Folder.publish_text
        failure_pending = [True]

        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            if failure_pending and f"{folder.uri()}/{name}".endswith(
                table.replace("/", "/_") + "/moves.json"
            ):
                failure_pending.clear()
                raise OSError("made-up outage")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
