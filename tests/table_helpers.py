"""Table folders, a DuckDB oracle over them, and row comparison for the tests.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
folders comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.01")
TINY = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows, with the same column names."""
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    assert df.columns == names
    got = Counter(rows_of(df))
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
