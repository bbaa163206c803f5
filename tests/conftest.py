"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from parceltide.session import session_builder
from tests import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="what all jobs are run on: awkward, empty, or a folder of TEST_DATA_DIR",
    )
    parser.addoption(
        "--seed", default=1, type=int, help="the seed of the generated awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The sample data spans this time zone's daylight saving transition, which must not affect any result.
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_tables(request):
    return awkward.tables(request.config.getoption("--seed"))


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return awkward.save(awkward_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(awkward_tables, tmp_path_factory):
    return awkward.save(
        dict.fromkeys(awkward_tables, []), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def tables_dir(data_root, awkward_dir, empty_dir, request):
    dataset = request.config.getoption("--tables")
    return {"awkward": awkward_dir, "empty": empty_dir}.get(
        dataset, f"{data_root}/{dataset}"
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
