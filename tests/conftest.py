"""Shared fixtures: a local Spark session, the test-data folders, and a DuckDB checker."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from wattflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="wattflow-tests", shuffle_partitions=4,
                            **{"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view by its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_normal(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_normal(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same multiset of rows, exactly."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
