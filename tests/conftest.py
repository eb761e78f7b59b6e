"""Shared fixtures: one local Spark session, the table folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tessera.session import build_session

TABLES = ["line_records", "broker_messages", "exchanges", "bindings", "subscriptions",
          "vector_messages", "vector_arrays", "vector_points", "rpc_requests", "rpc_replies", "timed_records"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tessera-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The small tables (sf0.01) that most tests read."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tessera-scratch-")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duck_for(data_dir)
    yield con
    con.close()
