"""Compare a Spark result with expected-result SQL run by DuckDB on the same
Parquet tables (registered as views under their table names)."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{base}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f) or f == 0:
            return 0.0 if f == 0 else "nan"
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def rows_of_sql(base: str, sql: str, digits: int = 9) -> Counter:
    con = duck(base)
    try:
        return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, base: str, sql: str, digits: int = 9, allow_empty: bool = False):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(base, sql, digits)
    if not allow_empty:
        assert sum(want.values()) > 0, "SQL result is empty"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
