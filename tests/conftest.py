"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from statlake.session import build_session

TABLES = ["raw_records", "api_responses", "stat_tables", "municipalities", "name_changes",
          "state_registry", "variable_dictionary"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "statlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="statlake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9):
    """Spark rows equal DuckDB rows of ``sql``, ignoring order, floats compared closely."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(r) for r in cur.fetchall()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
