"""Shared test helpers: DuckDB views over a source folder and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{source}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, sql: str, con) -> None:
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    assert list(df.columns) == columns
    got = rows_of(df.collect())
    assert got == expected
