"""Comparison helpers: run a DataFrame and DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        # significant digits, not decimal places: engines add large sums in different orders
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 11) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 11) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = normalized(res.fetchall(), digits)
    got = normalized(df.collect(), digits)
    assert df.columns == names
    assert len(got) == len(expected)
    if got != expected:
        missing = [r for r in expected if r not in got][:3]
        extra = [r for r in got if r not in expected][:3]
        raise AssertionError(f"rows differ; missing {missing}, unexpected {extra}")
