"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import numbers
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from hailgrid.session import build_session

TABLES = ("regions", "tracts", "ownership", "income", "report_files", "hail_reports")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="hailgrid-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hailgrid-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(root: str, name: str) -> str:
    """``sf0.001``-style folders live in the data root; ``odd`` is its sibling."""
    path = os.path.join(root, name)
    if os.path.isdir(path):
        return path
    return os.path.join(os.path.dirname(root.rstrip("/")), name)


def duckdb_views(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    """Comparable form of a value from Spark or DuckDB (9 significant digits for floats)."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, numbers.Number):
        f = float(v)
        if math.isnan(f):
            return None
        if math.isinf(f):
            return f
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return float("%.9g" % f)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return str(v)


def rows_of(df: pd.DataFrame, columns) -> list:
    return [tuple(canon(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False):
    assert list(actual.columns) == list(expected.columns)
    a, e = rows_of(actual, actual.columns), rows_of(expected, actual.columns)
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    assert a == e
