"""Joins of facts to dimensions, membership flags, orphans and period (range) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by these operators. Tables
# above it are joined with a shuffle (and AQE may still broadcast them at run
# time when their measured size turns out small).
BROADCAST_ROW_LIMIT = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a big table.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven to be at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def enrich_with_dimension(fact: DataFrame, dim: DataFrame, key: str,
                          attrs: dict[str, str], broadcast: bool = False) -> DataFrame:
    """Left equi-join that copies ``attrs`` (dimension column -> new name) onto the fact.

    Unmatched facts stay with null attributes. ``broadcast`` asks for a
    size-checked broadcast of the dimension.
    """
    side = dim.select(F.col(key).alias("_dim_key"),
                      *[F.col(src).alias(dst) for src, dst in attrs.items()])
    if broadcast:
        side = broadcast_if_bounded(side)
    joined = fact.join(side, fact[key] == side["_dim_key"], "left")
    return joined.drop("_dim_key")


def find_orphans(child: DataFrame, parent: DataFrame, key: str,
                 parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent key; a null key is an orphan."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias("_parent_key"))
    return child.join(keys, child[key] == keys["_parent_key"], "left_anti")


def keep_referenced(child: DataFrame, parent: DataFrame, key: str,
                    parent_key: str | None = None) -> DataFrame:
    """Child rows whose key exists in the parent; each child row appears at most once."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias("_parent_key"))
    return child.join(keys, child[key] == keys["_parent_key"], "left_semi")


def _expanded_days(periods: DataFrame, keys: Sequence[str], start_col: str, end_col: str,
                   whole_last_day: bool) -> DataFrame:
    start, end = F.col(start_col), F.col(end_col)
    dated = periods.filter(start.isNotNull() & end.isNotNull() & (start <= end))
    days = dated.select(*keys, F.explode(F.sequence(start, end)).alias("_day"), end.alias("_end"))
    full = F.lit(True) if whole_last_day else F.col("_day") < F.col("_end")
    return days.select(*keys, "_day", full.alias("_full_day"))


def period_days(periods: DataFrame, keys: Sequence[str], start_col: str, end_col: str,
                whole_last_day: bool = True) -> DataFrame:
    """The calendar days each period key covers: (keys..., ``_day``, ``_full_day``).

    A period runs from ``start_col`` 00:00:00 either through its whole last day
    (``whole_last_day``) or only to ``end_col`` 00:00:00 inclusive, in which case
    the last day is covered at midnight only (``_full_day`` false). Several rows
    with the same key (a repeated campaign id) cover the union of their periods,
    so each key and day appears once.
    """
    return (_expanded_days(periods, keys, start_col, end_col, whole_last_day)
            .groupBy(*keys, "_day").agg(F.max("_full_day").alias("_full_day")))


def day_join(facts: DataFrame, ts_col: str, days: DataFrame,
             max_broadcast_rows: int = BROADCAST_ROW_LIMIT, small: bool | None = None) -> DataFrame:
    """Hash-join facts to a day-keyed calendar (``_day``, ``_full_day`` and key columns)
    on the calendar date of ``ts_col``; a partly covered day matches only at midnight.

    The calendar is broadcast when it is proven small (``small``, or else a
    bounded row count of ``days``); otherwise both sides shuffle on the day and
    AQE splits skewed days.
    """
    if small if small is not None else has_at_most(days, max_broadcast_rows):
        days = F.broadcast(days)
    keyed = facts.withColumn("_day", F.to_date(F.col(ts_col)))
    joined = keyed.join(days, "_day", "inner")
    at_midnight = F.col(ts_col) == F.col("_day").cast("timestamp_ntz")
    return joined.filter(F.col("_full_day") | at_midnight).drop("_day", "_full_day")


def period_join(facts: DataFrame, ts_col: str, periods: DataFrame, keys: Sequence[str],
                start_col: str, end_col: str, whole_last_day: bool = True,
                max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Pair each fact with every period key (e.g. campaign id) whose period holds its
    timestamp, at most once per key; adds the key columns to the fact.

    Instead of a nested-loop theta join, periods are expanded to one row per
    covered calendar day and the facts are hash-joined on their own day.
    """
    days = period_days(periods, keys, start_col, end_col, whole_last_day)
    # The expansion before de-duplication bounds the calendar's size and needs no shuffle to count.
    small = has_at_most(_expanded_days(periods, keys, start_col, end_col, whole_last_day), max_broadcast_rows)
    return day_join(facts, ts_col, days, max_broadcast_rows, small)


def in_period(ts: Column, start: Column, end: Column, whole_last_day: bool = True) -> Column:
    """The bound test of :func:`period_join` as a column expression."""
    lo = start.cast("timestamp_ntz")
    if whole_last_day:
        return (ts >= lo) & (ts < F.date_add(end, 1).cast("timestamp_ntz"))
    return (ts >= lo) & (ts <= end.cast("timestamp_ntz"))


def lookup_campaign_period(cohort: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add each row's campaign start_date and end_date (null when the campaign is unknown)."""
    return cohort.join(campaigns.select("campaign_id", "start_date", "end_date"), "campaign_id", "left")


def attach_period_transactions(cohort: DataFrame, txns: DataFrame, whole_last_day: bool = False) -> DataFrame:
    """Left join of cohort rows (with start_date and end_date) to the same customer's
    transactions inside the period; cohort rows without one stay, with null
    transaction columns. The join is an equi-join on customer with the period
    test as a join condition, so no customer-by-transaction grid is formed."""
    t = txns.withColumnRenamed("customer_id", "_t_customer")
    cond = (cohort["customer_id"] == t["_t_customer"]) & in_period(
        t["transaction_date"], cohort["start_date"], cohort["end_date"], whole_last_day)
    return cohort.join(t, cond, "left").drop("_t_customer")
