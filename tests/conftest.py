"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB view set."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from placekiln.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="placekiln-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def plain(v):
    """A comparable plain value: structs and maps as sorted pairs, floats rounded."""
    if isinstance(v, Row):
        return tuple(sorted((k, plain(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def rows_bag(rows) -> Counter:
    return Counter(repr(tuple(plain(x) for x in r)) for r in rows)


def assert_same_rows(got, want) -> None:
    g, w = rows_bag(got), rows_bag(want)
    assert g == w, f"only in result: {list((g - w).items())[:3]}; only expected: {list((w - g).items())[:3]}"
