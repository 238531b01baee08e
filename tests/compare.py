"""Helpers to compare a Spark result with a DuckDB result or with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["order_lines", "line_revisions", "product_catalog", "geo_areas", "rfm_code_segments"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of_spark(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def close(a, b, rel=1e-9, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, want, key_len: int, label: str = "") -> None:
    """Rows match as multisets, keyed by their first ``key_len`` columns."""
    def sort_key(r):
        return tuple("" if x is None else str(x) for x in r[:key_len])

    got_s = sorted(got, key=sort_key)
    want_s = sorted(want, key=sort_key)
    assert len(got_s) == len(want_s), f"{label}: {len(got_s)} rows, expected {len(want_s)}"
    for g, w in zip(got_s, want_s):
        assert all(close(x, y) for x, y in zip(g, w)), f"{label}: got {g} expected {w}"
