"""Shared fixtures: one local Spark session, test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stayframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stayframe-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="stayframe-test-")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')"
            )
    out = con.execute(sql).df()
    con.close()
    return out


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) or hasattr(v, "item"):
        try:
            v = v.item()
        except AttributeError:
            pass
        if isinstance(v, float):
            return (1, round(v, 6))
        return (1, v)
    return (1, v)


def _rows(df: pd.DataFrame, cols):
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((a, str(b)) for a, b in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-6, abs_tol=1e-9):
    """Equal as multisets of rows; numbers compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    ra, re_ = _rows(actual, cols), _rows(expected, cols)
    for i, (x, y) in enumerate(zip(ra, re_)):
        for c, a, b in zip(cols, x, y):
            if a[0] == 0 or b[0] == 0:
                assert a == b, (i, c, x, y)
            elif isinstance(a[1], float) or isinstance(b[1], float):
                assert math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_tol), (i, c, x, y)
            else:
                assert a[1] == b[1], (i, c, x, y)


@pytest.fixture(scope="session")
def compare_sql():
    def run(df, sql: str, data_dir: str, rel=1e-6, abs_tol=1e-9):
        actual = df.toPandas()
        expected = duckdb_frame(sql, data_dir)
        expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
        assert_same_rows(actual, expected, rel=rel, abs_tol=abs_tol)
        return actual

    return run
