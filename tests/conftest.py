"""Shared Spark session and test-data locations.

The folder holding the sf0.001, sf0.01, sf0.1 and odd tables comes from the
TEST_DATA_DIR environment variable.  Scratch folders are fresh per session.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tally.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01, sf0.1 and odd tables")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    }
    session = build_session("tally-tests", master="local[8]", conf=conf)
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tally-checkpoints-", dir="/tmp"))
    sc.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    """A new empty folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="tally-test-", dir="/tmp")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
