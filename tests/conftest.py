"""Shared fixtures: one local Spark session, the test table folders, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["shoppers", "purchases", "order_lines", "order_payments", "order_reviews", "catalog"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("lapsewatch-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lapsewatch-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck_for(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, con, sql, digits=6):
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    got = [tuple(norm(v, digits) for v in r) for r in df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = [tuple(norm(v, digits) for v in r) for r in res.fetchall()]
    assert df.columns == cols
    assert sorted(got, key=_key) == sorted(want, key=_key)
