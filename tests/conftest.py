"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparer."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from quarry.session import build_session

TABLES = (
    "video_rows",
    "user_rows",
    "receipt_cells",
    "day_totals",
    "rep_board",
    "topic_records",
    "text_lines",
    "documents",
    "orders",
    "customer",
    "events",
)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quarry-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(sf01):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


def _close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if hasattr(a, "asDict"):
        a = a.asDict()
    if hasattr(b, "asDict"):
        b = b.asDict()
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo") and a is not None and b is not None:
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _sort_key(row) -> tuple:
    return tuple(str(x) for x in row)


def rows_match(got, expected) -> bool:
    g = sorted((tuple(r) for r in got), key=_sort_key)
    e = sorted((tuple(r) for r in expected), key=_sort_key)
    return len(g) == len(e) and all(
        len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e)
    )


def assert_matches_sql(df, con, sql):
    got = df.collect()
    expected = con.sql(sql).fetchall()
    assert rows_match(got, expected), f"{len(got)} rows vs {len(expected)} expected"
