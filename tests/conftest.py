"""Shared Spark session and test-data folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
landing folders.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("bourse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bourse-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_landing():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def landing():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="bourse-test-")
