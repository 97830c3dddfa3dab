"""Comparing a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("job_roles", "candidates", "stage_events", "scorecards", "talent_market_map", "role_families")


def duckdb_rows(folder: str, statement: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(statement)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False):
    """True when both row lists hold the same rows (as bags unless ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    return a == b


def first_difference(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only in spark {only_a}; only in duckdb {only_b}"
