"""Shared pytest fixtures for the Spark session and source tables."""

import os

import pytest

from tests import awkward, small_desk
from tests.settings import large_table_paths
from tests.tables import write_tables
from ticketloom.session import start_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
    }
    return start_session("local[*]", spark_conf)


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor, such as ``sf0.01``, to its data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **small_desk.TABLES)


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
