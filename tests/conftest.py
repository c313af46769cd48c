"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerline.session import build_session

SOURCE_TABLES = [
    "customers_a",
    "customers_b",
    "products_a",
    "products_b",
    "purchases_a",
    "purchases_b",
    "sale_changes",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="ledgerline-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        root = tempfile.mkdtemp(prefix="ledgerline-test-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in [*SOURCE_TABLES, "customer_segments"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return f"{v:.8g}"
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            exact.append(None)
        elif isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(_norm(v))
    return tuple(exact), floats


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(spark_df, sql: str, folder: str, columns=None):
    """The Spark result and the DuckDB result hold the same multiset of rows.

    Doubles compare with a relative tolerance of 1e-9: means of doubles depend
    on summation order, which differs between engines and partitionings."""
    columns = columns or spark_df.columns
    got_rows = spark_df.select(*columns).collect()
    con = duck(folder)
    rel = con.sql(sql)
    assert list(rel.columns) == list(columns), (rel.columns, columns)
    want_rows = rel.fetchall()
    got = normalized(got_rows)
    want = normalized(want_rows)
    if got == want:
        return
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    buckets: dict = {}
    for row in want_rows:
        key, floats = _split(row)
        buckets.setdefault(key, []).append(floats)
    unmatched = []
    for row in got_rows:
        key, floats = _split(row)
        candidates = buckets.get(key, [])
        for i, cand in enumerate(candidates):
            if _close(floats, cand):
                candidates.pop(i)
                break
        else:
            unmatched.append(row)
    assert not unmatched, f"{len(unmatched)} rows unmatched, e.g. {unmatched[:3]}"
