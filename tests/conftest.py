"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from barwise.session import build_session

TABLES = [
    "bars", "ticks", "listings", "topic_records", "inference_log", "experiments", "runs",
    "model_versions", "events",
]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app="barwise-tests", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)
