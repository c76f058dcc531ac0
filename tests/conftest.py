"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from meterhouse import Lake, build_session, execution
from tests import awkward
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city_dir(tables_dir):
    """Input directory with one year of synthetic trip data for a city."""
    return str(tables_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_city_dir(tables_dir):
    """Like ``city_dir``, but with ten times as many rows."""
    return str(tables_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture(autouse=True)
def retry_without_pause(monkeypatch):
    monkeypatch.setattr(execution, "sleep", lambda seconds: None)
