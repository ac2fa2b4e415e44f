"""Shared pytest hooks and fixtures for the Spark session and input datasets."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from shipshelf.session import build_session
from shipshelf.sources.folders import Folder
from shipshelf.sources.schemas import TABLE_SCHEMAS
from tests.support.faults import stoppable_write
from tests.support.rough import DirtyTableGenerator
from tests.support.tables import (
    DISTRIBUTED_SETTINGS,
    get_dataset_path,
    settings,
    write_source,
)

MAX_CONCURRENT_CASES = 7
OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption(
        "--rough-seed",
        type=int,
        default=1,
        help="seed of the randomly made awkward tables",
    )


def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a test marked ``side_by_side`` concurrently, reporting each outcome separately.

    A job on small tables uses only one core. All cases start with the first and share its fixtures, including folders.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
        arguments = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        for case in pyfuncitem.session.items:
            if case.function is test_func:
                case.stash[OUTCOME_KEY] = pool.submit(
                    test_func, **(arguments | case.callspec.params)
                )
        pyfuncitem.parent.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes() -> Iterator[None]:
    with patch.object(DataFrameWriter, "parquet", stoppable_write):
        yield


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "shipshelf-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark) -> Iterator[None]:
    with settings(spark, DISTRIBUTED_SETTINGS):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def rough_rows(pytestconfig) -> dict[str, list[dict]]:
    generator = DirtyTableGenerator(pytestconfig.getoption("--rough-seed", 1))
    return {name: getattr(generator, name)() for name in TABLE_SCHEMAS}


@pytest.fixture(scope="session")
def rough_source(spark, rough_rows, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("rough"), **rough_rows)


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "rough", "empty"])
def source(request) -> str:
    """Parametrize a test over the supplied dataset, generated dirty data and empty tables."""
    if request.param == "given":
        return get_dataset_path("sf0.01")
    if request.param == "rough":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(f"{request.param}_source")
