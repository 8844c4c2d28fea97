import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farehouse import Warehouse, get_session
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def started(request, spark, data_dirs):
    """Submit the module's selected ``(query, data)`` cases and yield their futures.

    Planning dominates the runtime of small queries, so they run concurrently ahead of their tests.
    """
    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )

    def run_query(query, data):
        return query(spark, data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, query, data):
    """Return the result of ``query`` on the dataset named ``data`` as an Arrow table."""
    return started[query, data].result()


@pytest.fixture
def data_dir(data_dirs, data) -> str:
    return data_dirs[data]
