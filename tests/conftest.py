"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest

from tillroll.session import build_session

FEEDS = ("order_lines", "shoppers", "product_catalog", "outlets", "fx_rates", "field_docs", "landing_files")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[8]", app_name="tillroll-tests", shuffle_partitions=8, extra={
        "spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def same_rows(df, con, sql: str):
    """Compare a Spark result with a DuckDB query: columns and row multisets."""
    rows = df.collect()
    res = con.sql(sql)
    expected = res.fetchall()
    got = sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
    want = sorted((tuple(normalise(v) for v in r) for r in expected), key=repr)
    assert df.columns == res.columns
    assert got == want
