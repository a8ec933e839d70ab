"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from lacuna.operators.shards import ROWS_PER_SHARD_SETTING
from lacuna.session import build_session
from lacuna.storage.sizes import SMALL_INPUT_SETTING
from lacuna.storage.state import StateStore
from tests.awkward_archive import EdgeCaseArchive
from tests.support import settings

# Treat all input as large and shard keys every few rows to simulate skewed keys on a cluster.
SHARDED_CONFIG = {SMALL_INPUT_SETTING: "0", ROWS_PER_SHARD_SETTING: "7"}
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST to expose any time zone dependence."""
    session = build_session(
        "lacuna-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(folder)


@pytest.fixture
def sharded(spark):
    with settings(spark, SHARDED_CONFIG):
        yield


@pytest.fixture(params=["whole", "sharded"])
def either_layout(request):
    """Run a test both with and without key sharding."""
    if request.param == "sharded":
        request.getfixturevalue("sharded")


@pytest.fixture
def store(spark, tmp_path):
    return StateStore(spark, str(tmp_path / "state"))


@pytest.fixture(scope="session")
def archives(spark, data_dir, tmp_path_factory):
    """Return the session and folder for the sample archive (unsharded) and the edge-case archive (sharded)."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseArchive(seed=1).write(edge_case_dir)
    sharded_session = spark.newSession()
    for name, value in SHARDED_CONFIG.items():
        sharded_session.conf.set(name, value)
    return {
        "sample": (spark.newSession(), data_dir / "sf0.01"),
        "awkward": (sharded_session, edge_case_dir),
    }


@pytest.fixture(scope="session")
def query_runs(request, archives):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(query, archive):
        session, folder = archives[archive]
        result = query(session, str(folder))
        return SimpleNamespace(result=result, rows=result.collect(), folder=folder)

    tests = [test for test in request.session.items if "run" in test.fixturenames]
    unique_cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["run"]) for test in tests
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {case: pool.submit(run_query, *case) for case in unique_cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "awkward"])
def run(request, query, query_runs):
    """Return the ``result``, collected ``rows`` and archive ``folder`` for the test's ``query`` parameter."""
    return query_runs[query, request.param].result()
