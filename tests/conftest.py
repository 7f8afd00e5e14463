"""Shared fixtures: one local Spark session, the test table folders and DuckDB views over them.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from convspark.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = local_session("convspark-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of a folder."""
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, places: int = 6):
    """A comparable form of a value: floats rounded, NaN as text, lists as tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), places)
    return v


def rows_of(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
