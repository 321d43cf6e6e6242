"""Shared fixtures: one local Spark session, the table folders, and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import time
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "readings", "line_log", "movie_log", "rating_log", "change_events", "meter_lines",
    "meter_line_times",
    "array_files", "text_files",
)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="keyflow-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keyflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def data_dir(request) -> str:
    return os.path.join(_data_root(), request.param)


def duck(base: str):
    """A DuckDB connection with one view per table of ``base``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def canon(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return canon([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return canon(rows)


def assert_same(df, con, sql):
    """The DataFrame and the DuckDB query return the same multiset of rows."""
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first: {diff}")
