"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["feed_pages", "landed_events", "feed_state", "state_regions"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def _close(a, b) -> bool:
    return all((x == y) or (x == "NaN" and y == "NaN")
               or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
               for x, y in zip(a, b))


def _match_approx(missing: Counter, extra: Counter) -> bool:
    """Pair rows that differ only in float fields within a relative 1e-9."""
    left = sorted((_split(r) for r in missing.elements()), key=repr)
    right = sorted((_split(r) for r in extra.elements()), key=repr)
    return len(left) == len(right) and all(a[0] == b[0] and _close(a[1], b[1]) for a, b in zip(left, right))


def assert_same(spark_df, con, sql: str):
    columns = spark_df.columns
    got = multiset(tuple(r) for r in spark_df.select(*columns).collect())
    rel = con.sql(sql)
    names = rel.columns
    assert [c.lower() for c in names] == [c.lower() for c in columns], (names, columns)
    want = multiset(rel.fetchall())
    missing, extra = want - got, got - want
    if missing or extra:
        assert _match_approx(missing, extra), (list(missing.items())[:5], list(extra.items())[:5])
