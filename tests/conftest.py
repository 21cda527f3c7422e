"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="roadwatch-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("roadwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return table_folder("sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    return table_folder("odd")
