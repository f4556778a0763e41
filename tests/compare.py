"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["erp_tags", "erp_tag_reads", "erp_epc", "erp_skus", "erp_phase_moves", "erp_suggestions",
          "erp_suggestion_lines", "erp_orders", "bin_tags", "tag_queue", "pick_queue", "order_lines"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:n]}; "
            f"{sum(only_b.values())} rows only in DuckDB, e.g. {list(only_b)[:n]}")
