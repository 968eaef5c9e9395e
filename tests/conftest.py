"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from camtally import get_session
from camtally.operators.joins import BROADCAST_LIMIT_SETTING
from camtally.session import overridden
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("tests", "local[4]", 3, settings)
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)
