"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["passenger_stats", "landing_stats", "passenger_docs", "airline_renames", "region_changes", "gate_changes"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, digits: int = 9, ordered: bool = False):
    """Same column names, and the same rows as a multiset (or list, when `ordered`)."""
    cols = [d[0] for d in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert df.columns == cols, (df.columns, cols)
    a = rows_of_spark(df, digits)
    b = rows_of_duck(con, sql, digits)
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        if ca != cb:
            only_a = list((ca - cb).items())[:5]
            only_b = list((cb - ca).items())[:5]
            raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}")
