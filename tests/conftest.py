"""Shared fixtures: a local Spark session and the folder of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from platewise.session import build_session

    scratch = tempfile.mkdtemp(prefix="platewise-tests-")
    session = build_session(
        master="local[8]", app_name="platewise-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "platewise.output.dir": os.path.join(scratch, "exports"),
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
