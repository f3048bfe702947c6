"""Shared fixtures: one local Spark session, the test-data folder, and a
comparison of a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from paddock.session import build_session

FEEDS = ("circuits", "races", "constructors", "drivers", "results", "qualifying",
         "pit_stops", "lap_times", "race_layouts", "tyre_sets")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "paddock-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, raw_root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{raw_root}/{feed}.parquet')")
    result = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in result), key=_key)


def assert_same_rows(spark_df, sql: str, raw_root: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = rows_of(spark_df)
    want = duck_rows(sql, raw_root)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
