"""Shared fixtures: one local Spark session and the folder of generated test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from foldwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="foldwise-tests-")
    session = build_session("local[4]", 4, checkpoint_dir=work)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(tiny):
    """DuckDB over the sf0.001 tables, each registered as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(tiny)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tiny, name)}')")
    yield con
    con.close()


def rows_equal(left, right, tol: float = 1e-9) -> bool:
    """Two lists of tuples equal as multisets, floats within ``tol`` (relative)."""
    if len(left) != len(right):
        return False

    def norm(r):
        return tuple((None if v is None else (round(float(v), 6) if isinstance(v, float) else v)) for v in r)

    a = sorted(left, key=lambda r: repr(norm(r)))
    b = sorted(right, key=lambda r: repr(norm(r)))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif abs(float(u) - float(v)) > tol * max(1.0, abs(float(u)), abs(float(v))):
                    return False
            elif u != v:
                return False
    return True
