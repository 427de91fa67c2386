"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from merchfeed.session import build_session, changed_settings
from tests.support import write_tables
from tests.tangled import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "merchfeed tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            # The tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a small, realistic dataset."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the directory of a dataset large enough to evaluate estimates and models."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    """Generate edge-case tables with frequent nulls, duplicates and key collisions."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def input_of(tmp_path_factory):
    """Return a factory that writes rows to an input directory; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")
