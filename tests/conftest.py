"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from feira.session import get_session
from table_helpers import data_root, sf_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = get_session("feira-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="feira-test-ckpt-"),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="feira-test-wh-"),
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
