"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from platterstat.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="platterstat-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
