import os
from pathlib import Path

import pytest

from slatewise.operators.slices import MIN_SLICE_ROWS_SETTING
from slatewise.plans.catalog import JOBS
from slatewise.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import Prefetched, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "slatewise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            # Far from UTC, so that a result that depends on the time zone fails.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables in three sizes: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def reshuffled(tmp_path_factory) -> str:
    """The awkward tables with both logs reversed and every log row repeated."""
    tables = generate_edge_case_tables()
    doubled = {name: tables[name][::-1] * 2 for name in ("train_log", "test_log")}
    return write_tables(tmp_path_factory.mktemp("reshuffled"), **tables | doubled)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def prefetched() -> Prefetched:
    return Prefetched()


@pytest.fixture
def result_on(spark, request, prefetched):
    """Gives the result of the test's ``job`` on a data folder, as an Arrow table."""
    return lambda data: prefetched.result(
        request, lambda job: JOBS[job](spark, data).toArrow()
    )


@pytest.fixture
def trial_on(spark, request, prefetched, tmp_path):
    """Gives the result of the test's ``job`` on a data folder as a pandas table, and the folder that it wrote to."""

    def run(data: str, job):
        return (
            job(spark, data, tmp_path / job.__name__).toPandas(),
            tmp_path / job.__name__,
        )

    return lambda data: prefetched.result(request, lambda job: run(data, job))


@pytest.fixture
def tiny_slices(spark):
    """Makes groups of a few rows count as too large for one task."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 4}):
        yield
