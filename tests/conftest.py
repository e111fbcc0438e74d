"""Fixtures for the shared Spark session and the test source directories."""

import os
from pathlib import Path

import pytest

from tenuremart.session import configure, create_session_builder
from tenuremart.sources.logs import AccountLogs
from tenuremart.sources.tables import Warehouse
from tests.bank import generate_dirty_sources, write_sources

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(autouse=True)
def plans_of_large_inputs(request):
    """Use shuffle joins in dirty-data tests. Small inputs would otherwise always be broadcast."""
    if "dirty_dir" not in request.fixturenames and "dirty" not in request.node.name:
        yield
        return
    conf = request.getfixturevalue("spark").conf
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def logs_of(spark, tmp_path_factory):
    """Return a factory that writes rows, keyed by source, and loads them as `AccountLogs`."""
    return lambda rows: AccountLogs.at(
        spark, write_sources(tmp_path_factory.mktemp("logs"), rows)
    )


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("dirty"), generate_dirty_sources(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "dirty"])
def source_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
