"""Shared fixtures: one local Spark session and the input-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from ordermart.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[8]", "ordermart-tests", conf)
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")
