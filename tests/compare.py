"""Bag comparison of Spark results with DuckDB runs of reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(df.collect())


def duck_bag(con, sql: str) -> Counter:
    return bag(con.execute(sql).fetchall())


def assert_same_bag(got: Counter, want: Counter, limit: int = 5) -> None:
    if got == want:
        return
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    raise AssertionError(
        f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
        f"unexpected: {extra}\nmissing: {missing}"
    )
