from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nearsay.session import build_session, session_settings
from tests.awkward_tables import build_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Small jobs spend much of their time zeroing memory pages and garbage collecting them.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "4m",
    }
    session = build_session("nearsay tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="module")
def side_by_side(spark: SparkSession) -> Iterator[Callable]:
    """Run ``check(session, query)`` concurrently for a test's selected cases, reporting each separately.

    On small tables, query runtime is dominated by single-threaded planning.
    """
    futures = {}

    def run_check(request: pytest.FixtureRequest, check: Callable) -> None:
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(
                    check, spark.newSession(), item.callspec.params["query"]
                )
        futures[request.node].result()

    pool = ThreadPoolExecutor(max_workers=4)
    yield run_check
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def like_large_data(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join_strategy(request: pytest.FixtureRequest) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("like_large_data")
