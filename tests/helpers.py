"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from .conftest import TABLES


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def canon(rows, digits: int = 6):
    return sorted([tuple(norm(x, digits) for x in r) for r in rows], key=_key)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def run_sql(base_dir: str, sql: str):
    con = duck(base_dir)
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


def spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _sort_key(row):
    return tuple((x is None, round(x, 3) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_match(got, expected):
    """Same multiset of rows; floats compared with a relative tolerance of 1e-9."""
    g = sorted([tuple(norm(x, 12) for x in r) for r in got], key=_sort_key)
    e = sorted([tuple(norm(x, 12) for x in r) for r in expected], key=_sort_key)
    assert len(g) == len(e), (len(g), len(e))
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y)]
    assert not bad, bad[:3]
