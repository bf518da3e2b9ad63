"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from campaignlens.settings import RAW_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw extract registered as a view under its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"spark-only {sum(only_a.values())}: {list(only_a)[:limit]}\n"
            f"duckdb-only {sum(only_b.values())}: {list(only_b)[:limit]}")
