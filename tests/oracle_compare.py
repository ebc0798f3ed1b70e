"""Run reference SQL on DuckDB over a folder of Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over every ``<folder>/<name>.parquet`` as view ``name``."""
    con = duckdb.connect()
    try:
        for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-12, limit=5):
    """Multiset comparison; returns a list of human-readable differences (empty when equal)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
