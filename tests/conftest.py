"""Shared fixtures: one local Spark session, the test tables and DuckDB checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from revlens.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="revlens-test-ckpt-")
    session = build_session(master="local[4]", app_name="revlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(tables_root(), "odd")
