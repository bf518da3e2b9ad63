"""Builders of small raw extracts for tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens.settings import RAW_COLUMNS


def raw(spark: SparkSession, table: str, rows: list[dict], load_ts: bool = False) -> DataFrame:
    """A raw extract: every business column as text, missing keys as null."""
    cols = list(RAW_COLUMNS[table])
    schema = ", ".join(f"{c} string" for c in cols) + (", load_ts timestamp_ntz" if load_ts else "")
    data = [tuple(r.get(c) for c in cols) + ((r.get("load_ts"),) if load_ts else ()) for r in rows]
    return spark.createDataFrame(data, schema)
