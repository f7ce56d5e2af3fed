"""Shared fixtures: a local Spark session, the test data folder and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from meterflow.session import RECOMMENDED_CONF

TABLES = [
    "utility_profiles",
    "feed_routes",
    "feed_files",
    "usage_raw",
    "responses",
    "submissions",
    "cap_snapshots",
    "report_ledger",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[8]").appName("meterflow-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def normalize(rows, digits: int = 6) -> list[tuple]:
    """Rows as sortable tuples with floats rounded, for order-free comparison."""

    def cell(v):
        if isinstance(v, float):
            if math.isnan(v):
                return "nan"
            return round(v + 0.0, digits)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
