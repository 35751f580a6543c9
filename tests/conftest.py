"""Shared fixtures: one local Spark session and the folder of stored tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.maxMetadataStringLength", "5000")  # plan tests read whole filter lists
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the session's checkpoint folder; make a private one only when none is set.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple(
        (x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(actual, expected, rel=1e-9):
    """Compare two bags of rows, floats within a relative tolerance."""
    a = canonical(actual)
    e = canonical(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=rel, abs=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')"
            )
    return con.execute(sql).fetchall()
