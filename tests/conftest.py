"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
environment variable ``TEST_DATA_DIR``. ``TXLAKE_TEST_SCALE`` picks the scale
the comparisons run at (default ``sf0.001``).
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("txlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def scale_dir() -> str:
    return str(data_root() / os.environ.get("TXLAKE_TEST_SCALE", "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", str(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
