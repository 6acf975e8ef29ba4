"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, digits))
    if isinstance(v, dict):
        return (2, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (6, v.isoformat())
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (5, str(v))


def rows_of(records, columns, digits):
    return sorted(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits=6):
    cols = df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], cols, digits), cols


def duck_rows(con, sql, columns, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns, digits)


def assert_same(df, con, sql, digits=6):
    got, cols = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"[:3000])
