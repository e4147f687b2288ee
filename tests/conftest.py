from __future__ import annotations

import os
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from rolesift.runtime import BROADCAST_SETTING
from tests import made_up
from tests.support import DuckDBQueryRunner


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # The tests reuse the same few plans, so a larger codegen cache avoids recompiling them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # On tables this small, rendering plans and capturing call sites add significant overhead.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to catch dates mistakenly computed in the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Shanghai")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    # Start outside the repository so that Python workers cannot import the library, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given(request) -> DuckDBQueryRunner:
    """Return a query runner over the shared test tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1 to run this test."
        )
    folder = os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )
    return DuckDBQueryRunner(os.path.abspath(folder))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> DuckDBQueryRunner:
    """Return a query runner over small synthetic tables of edge cases."""
    return DuckDBQueryRunner(
        made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
        )
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcast joins to simulate full-scale tables."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["given", "awkward"])
def tables(request) -> DuckDBQueryRunner:
    """Parametrize a test over the shared and edge-case datasets."""
    return request.getfixturevalue(request.param)
