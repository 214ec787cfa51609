"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable."""

import os
import tempfile

import pytest

from paddock.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    if active is None:
        probe = build_session(master="local[8]", conf=conf)
    else:
        probe = active
    if not probe.conf.get("spark.checkpoint.dir", None):
        probe.conf.set("spark.checkpoint.dir",
                       tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
