"""Fixtures for a shared Spark session, the sample data folders and synthetic edge-case data."""

import os

import pytest

from tallystar.session import build_session
from tallystar.sources.store import Store
from tests.made_up import generate_edge_case_tables, write_data_folder
from tests.settings import LARGE_DATA_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Any join that Spark could only plan as a cartesian product fails its test.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(f"local[{os.environ.get('TEST_CORES', '*')}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Provide the sample data with default settings, and the edge-case data with large-data query plans."""
    settings = (
        LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
        if request.param == "awkward"
        else {}
    )
    with configured(spark, settings):
        yield request.getfixturevalue(f"{request.param}_dir")
