"""Shared fixtures: a local Spark session, the test tables and a DuckDB twin.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from marketmood.session import build_session, checkpoint_dir

TABLES = ["companies", "company_reports", "price_bars", "api_responses", "news_labels",
          "company_news", "forum_posts", "microposts", "saved_pages", "lexicon"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "marketmood-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session, tempfile.mkdtemp(prefix="mm-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, dict):  # a struct: its values in field order
        b = tuple(b.values())
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def assert_same_rows(spark_df, con, sql, key=None, tol=1e-9):
    """Compare a Spark result with a DuckDB query: same columns, same multiset of rows."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    assert [c.lower() for c in want_cols] == [c.lower() for c in cols], (want_cols, cols)
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return tuple((x is None, str(type(x)), x if x is not None else 0)
                     if not isinstance(x, (list, dict)) else (False, "c", str(x))
                     for x in (row[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
