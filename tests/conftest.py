"""Shared fixtures: one local Spark session, test-data folders, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from ledgermend.session import build_session

PLANS = Path(__file__).resolve().parent.parent / "ledgermend" / "plans"


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgermend-test-"))
    yield session
    session.stop()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over every Parquet table of ``folder``, registered by name."""
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def normal(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in row) for row in rows), key=repr)


def assert_same_rows(got, expected) -> None:
    got, expected = normal_rows(got), normal_rows(expected)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if got != expected:
        seen = set(got)
        missing = [r for r in expected if r not in seen][:5]
        extra = [r for r in got if r not in set(expected)][:5] if len(got) < 5000 else []
        raise AssertionError(f"expected rows not produced: {missing}; unexpected rows: {extra}")
