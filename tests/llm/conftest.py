"""Fixture for exercising large-corpus code paths with small inputs."""

import pytest

from tierfill.llm.steps import BROADCAST_BYTES_KEY


@pytest.fixture
def as_if_large(configure, tiny_tasks):
    """Disable size-based broadcasting and lower the hot-group threshold to a few rows."""
    configure(BROADCAST_BYTES_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
