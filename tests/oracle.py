"""Comparison of a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits + 4}g}")
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, tables: str, sql: str, digits: int = 6):
    """Spark rows equal DuckDB rows, as multisets, with doubles rounded."""
    cols, expected = duckdb_rows(tables, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mism = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mism, mism[:5]
