"""Helpers to compare Spark results with reference SQL run in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "price_changes",
    "change_files",
    "current_prices",
    "checkpoint_log",
    "currency_responses",
    "rate_responses",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return decimal.Decimal(repr(v)).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    """Rows of a Spark frame (session time zone UTC), normalized."""
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_l}\nonly in sql ({sum((right - left).values())}): {only_r}"
