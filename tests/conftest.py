"""Shared fixtures: one local Spark session and the dataset folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from gwaspark.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "8g"}
    session = build_session(master="local[4]", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gwaspark-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return dataset("odd")
