"""Shared fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from support import data_dir


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="fraglens-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fraglens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Only where the session names no checkpoint folder: a scratch one for the tests.
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
