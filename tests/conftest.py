"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tunepulse.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tunepulse-test-")
    session = build_session(
        "tunepulse-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster: give checkpoints a folder only where the
    # session names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tunepulse-case-")
