"""Shared fixtures for the local Spark session and test data directories."""

import os
from collections.abc import Iterator
from concurrent.futures import Future

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.parallel import start_marked_tests
from tests.rows import DataFolder
from tillstream.session import local_session
from tillstream.sources.catalog import BATCH_BYTES_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a non-UTC session so that jobs that depend on the time zone fail their tests."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # The optimizing JIT compiler is not worth its overhead for many tiny queries.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.driver.memory": "6g",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session that plans small inputs like large ones: no coalescing or auto-broadcast.

    ANSI mode is also disabled, to cover non-ANSI casts and arithmetic.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


@pytest.fixture(scope="session")
def file_by_file(spark: SparkSession) -> SparkSession:
    """Return a session that processes a backlog one file per batch."""
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    return session


def get_test_data_dir(name: str) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``, failing if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the smallest test dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a test dataset large enough to evaluate estimates and models."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, ties, duplicates, hot keys and malformed messages."""
    return DataFolder(tmp_path_factory.mktemp("odd")).deliver(
        **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Create empty input tables for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def started_tests(
    request: pytest.FixtureRequest,
) -> Iterator[dict[pytest.Item, Future]]:
    """Start the module's concurrent tests and yield their futures."""
    yield from start_marked_tests(request)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test that is already running, instead of calling it."""
    if "started_tests" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["started_tests"][pyfuncitem].result()
    return True
