"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from churnkit.session import build_session
from comparison import tables_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    existing = SparkSession.getActiveSession()
    session = build_session("churnkit-tests", master="local[8]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and not existing:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="churnkit-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")
