"""Shared fixtures: one local Spark session, table folders and a DuckDB checker."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from leafline.session import build_session

FARM_TABLES = (
    "trays", "farm_docs", "crop_samples", "sensor_packets", "camera_frames", "frame_reviews",
    "leaf_files", "leaf_embeddings", "train_batches", "crop_selections",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="leafline-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(sql: str, tables_dir: str) -> list[dict]:
    """Run SQL in DuckDB with each farm table registered as a view; rows as dicts."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FARM_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _sort_key(v):
    if isinstance(v, float):
        return ("f", round(v, 4))
    if isinstance(v, tuple):
        return ("t", tuple(_sort_key(x) for x in v))
    return (type(v).__name__, v if v is not None else "")


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(r[c]) for c in cols) for r in records]
    return sorted(rows, key=lambda row: repr(tuple(_sort_key(x) for x in row)))


def assert_same_rows(spark_df, expected: list[dict], cols: list[str] | None = None) -> None:
    got = [r.asDict() for r in spark_df.collect()]
    cols = cols or list(spark_df.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"
