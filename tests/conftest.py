"""Shared fixtures: one local Spark session, the data folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def sf001() -> str:
    return folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return folder("odd")


def duck_rows(data_folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for view in ["txns", "accounts", "customers", "account_versions", "txn_lines", "account_lines", "customer_lines"]:
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_folder}/{view}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, *, columns=None):
    got = [tuple(r) for r in spark_df.collect()]
    g, e = as_multiset(got), as_multiset(expected_rows)
    if g != e:
        extra = list((g - e).elements())[:5]
        missing = list((e - g).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected_rows)} expected; extra {extra}; missing {missing}")
    if columns is not None:
        assert spark_df.columns == columns
