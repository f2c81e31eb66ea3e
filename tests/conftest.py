"""Shared fixtures for the Spark session, sample tables and per-test config overrides."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.building import DataFrameBuilder
from tierfill import build_session
from tierfill.operators.skew import HOT_GROUP_ROWS_KEY
from tierfill.session import temporary_settings
from tierfill.sources.location import Location
from tierfill.sources.sinks import DRAFTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tierfill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make(spark) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_settings(spark, {key: str(value)})
        )


@pytest.fixture
def tiny_tasks(configure):
    """Lower the hot-group threshold so that small inputs exercise the skew-handling paths."""
    configure(HOT_GROUP_ROWS_KEY, 4)


@pytest.fixture
def stop_between_renames(monkeypatch):
    """Return a function that makes swaps fail after the old version has been moved aside."""
    original_move_to = Location.move_to

    def failing_move_to(self, target):
        if DRAFTS in str(self):
            raise OSError("stopped")
        original_move_to(self, target)

    return lambda: monkeypatch.setattr(Location, "move_to", failing_move_to)
