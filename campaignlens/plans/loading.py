"""Reports on how extracts arrive (load times against business times)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.arithmetic import hours_between
from campaignlens.functions.parsing import parse_timestamp
from campaignlens.settings import LOAD_TS


def late_arrival_report(raw_transactions: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per load day: rows loaded, rows loaded more than ``late_after_hours`` after their
    transaction time, and the worst lateness in hours (negative for future-dated rows).

    ``raw_transactions`` is the raw extract with ``load_ts``, repeats included.
    """
    lateness = hours_between(F.col(LOAD_TS), parse_timestamp("transaction_date"))
    rows = raw_transactions.select(F.to_date(LOAD_TS).alias("load_day"), lateness.alias("_late"))
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.coalesce(F.col("_late") > late_after_hours, F.lit(False))).alias("late_rows"),
        F.max("_late").alias("max_lateness_hours"))
