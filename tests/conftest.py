"""Shared fixtures: one local Spark session, the stored tables, and DuckDB over the same files.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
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

from joinery import schema
from joinery.session import build_session
from joinery.sources.tables import Tables


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app="joinery-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g",
           "spark.sql.autoBroadcastJoinThreshold": str(8 * 1024 * 1024)})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="joinery-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(spark):
    return Tables.load(spark, data_dir())


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    for name in schema.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir()}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                     order_columns: tuple[int, ...] | None = None):
    """Same rows as a multiset; when ordered, also the same sequence of sort keys."""
    if ordered:
        pick = (lambda r: tuple(r[i] for i in order_columns)) if order_columns else (lambda r: r)
        assert [pick(r) for r in actual] == [pick(r) for r in expected]
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
