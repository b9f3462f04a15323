"""Shared fixtures: one local Spark session per test run and the sample datasets.

The datasets come from the folder named by TEST_DATA_DIR, which holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fundmart.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="fundmart-test-")
    session = build_session(
        "fundmart-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(root, "checkpoints"), "spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
