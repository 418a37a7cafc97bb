"""Shared fixtures for the Spark session and the test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.skew import HOT_GROUP_ROWS_CONF
from shelfcast.session import create_session, session_settings
from shelfcast.sources.scratch import CHECKPOINT_DIR_CONF
from tests.odd_chain import generate_edge_case_tables
from tests.support import write_tables

Query = Callable[[SparkSession, str], DataFrame]

# Exercise large-data code paths on small inputs: trigger skew handling, disable broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    HOT_GROUP_ROWS_CONF: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, for which the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return a sample dataset with enough series for accuracy assertions."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str, odd_dir: str
) -> dict[Query, Future]:
    """Run each ``query`` used by the module's selected tests and return a future with its result or exception.

    Tiny queries spend most of their time waiting, so they run concurrently. The edge-case dataset is processed with
    ``LARGE_DATA_CONF``.
    """

    def run_query(query: Query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    queries = dict.fromkeys(
        test.callspec.params["query"]
        for test in tests
        if "outcomes" in test.fixturenames
    )
    with session_settings(
        spark, LARGE_DATA_CONF if data_dir == odd_dir else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(inheritable_thread_target(spark)(run_query), query)
            for query in queries
        }
