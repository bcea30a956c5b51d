"""Shared pytest fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from shoptide.streaming.runner import Run
from tests.awkward import ShopDataGenerator
from tests.support import append_to_tables

MAX_CONCURRENT_CASES = 6

# The suite runs thousands of tiny Spark jobs, so query planning and compilation dominate its runtime.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session in a different time zone from the shop's, since results must not depend on it."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=conf | FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the small sample dataset."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of a sample dataset large enough to evaluate models and sketches."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    """Generate the rows of the edge-case dataset, keyed by table name."""
    return ShopDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory) -> str:
    """Write the edge-case dataset as input tables and return their directory."""
    return append_to_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def extreme_tables() -> dict[str, list[dict]]:
    """Generate a dataset with extreme numeric values and out-of-order messages."""
    return ShopDataGenerator(seed=2).extreme_tables()


@pytest.fixture(scope="session")
def extreme_dir(extreme_tables, tmp_path_factory) -> str:
    """Write the extreme-value dataset as input tables and return their directory."""
    return append_to_tables(tmp_path_factory.mktemp("extreme"), **extreme_tables)


@pytest.fixture
def run(tmp_path) -> Run:
    """Configure a streaming run that uses temporary paths and stops after processing all available data."""
    return Run(str(tmp_path / "output"), str(tmp_path / "progress"), drain=True)


@pytest.fixture(scope="session")
def _started() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def with_siblings(request, _started) -> Callable[[Callable], None]:
    """Return a function that runs a check with this case's parameters. The first call starts all cases concurrently."""
    pool, futures = _started

    def run_check(check: Callable) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run_check
