"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import collections
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
RAW = ("users", "campaigns", "sent_events", "open_events", "click_events", "unsubscribe_events")


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the raw tables of a data folder as views, by folder name."""
    cache = {}

    def get(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in RAW:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data(folder)}/{t}.parquet'")
            cache[folder] = con
        return cache[folder]

    return get


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows(records) -> collections.Counter:
    """A multiset of rows with floats rounded, for order-free comparison."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same(df, con, sql):
    """The DataFrame and the DuckDB statement return the same columns and multiset of rows."""
    expected = con.sql(sql)
    assert df.columns == list(expected.columns)
    got, want = rows(df.collect()), rows(expected.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
