"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["brewery_records", "landed_pages", "run_events", "object_listing", "bus_events"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def multiset(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck(tables_dir, sql)
    got = rows_of(df)
    assert list(df.columns) == cols, (df.columns, cols)
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        assert multiset(got) == multiset(exp), _diff(got, exp)


def _diff(got, exp):
    g, e = set(got), set(exp)
    return f"{len(got)} vs {len(exp)} rows; only ours: {list(g - e)[:3]}; only oracle: {list(e - g)[:3]}"
