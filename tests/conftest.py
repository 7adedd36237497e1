"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

PROJECT_TABLES = [
    "energy_readings",
    "meter_messages",
    "csv_lines",
    "stored_rollup_15m",
    "stored_rollup_1h",
    "stored_rollup_1d",
    "run_log",
    "storage_files",
    "table_layouts",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    root = data_root()
    if name == "odd":
        return os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("gridlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.maxMetadataStringLength", "100000")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, date):
        return ("date", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if v is None:
        return ("null",)
    return (type(v).__name__, v)


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "num":
            out.append(("num", float(f"{v[1]:.6g}")))
        else:
            out.append(tuple(str(x) for x in v))
    return tuple(str(x) for x in out)


def _close(a, b, rel=1e-9):
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df_or_rows):
    if hasattr(df_or_rows, "collect"):
        return [tuple(r) for r in df_or_rows.collect()]
    return [tuple(r) for r in df_or_rows]


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """Rows equal as multisets (or in order), floats within a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in rows_of(actual)]
    e = [tuple(_norm(v) for v in r) for r in rows_of(expected)]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel), f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
