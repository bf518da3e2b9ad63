"""Row filters, case normalisation and latest-version deduplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.parsing import parse_date, parse_decimal, parse_rounded_int, parse_timestamp, timestamp_literal
from campaignlens.sources.tables import fresh_path, materialize_table


def real_id(col: str, sentinel: str | None = None) -> Column:
    """True for a present id that is not the entity's placeholder (exact match)."""
    cond = F.col(col).isNotNull()
    if sentinel is not None:
        cond = cond & (F.col(col) != F.lit(sentinel))
    return cond


def drop_sentinel_keys(df: DataFrame, sentinels: dict[str, str]) -> DataFrame:
    """Keep rows whose columns are present and differ from their placeholder id."""
    cond = F.lit(True)
    for c, s in sentinels.items():
        cond = cond & real_id(c, s)
    return df.filter(cond)


def keep_accepted_values(df: DataFrame, domains: dict[str, Iterable[str]]) -> DataFrame:
    """Keep rows whose columns take one of their listed values; null fails."""
    cond = F.lit(True)
    for c, values in domains.items():
        cond = cond & F.col(c).isin(list(values))
    return df.filter(F.coalesce(cond, F.lit(False)))


def drop_future_rows(df: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    """Drop rows with a null value in ``col`` or one later than ``as_of``."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) <= timestamp_literal(as_of)))


def keep_valid_periods(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows with both bounds present and start <= end."""
    return df.filter(F.col(start).isNotNull() & F.col(end).isNotNull()
                     & (F.col(start) <= F.col(end)))


def filter_period(df: DataFrame, col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Keep timestamps from ``start`` 00:00:00 to ``end`` 00:00:00, both included."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    return df.filter(F.col(col).between(timestamp_literal(lo), timestamp_literal(hi)))


def normalize_case(df: DataFrame, lower: Iterable[str] = (), upper: Iterable[str] = ()) -> DataFrame:
    """Lower- or upper-case text columns in place; never trims."""
    lower, upper = set(lower), set(upper)
    return df.select(*[F.lower(c).alias(c) if c in lower else F.upper(c).alias(c) if c in upper
                       else F.col(c) for c in df.columns])


def latest_first(order_col: str, descending: bool = True,
                 tie_cols: Sequence[str] = ()) -> list[Column]:
    """Sort order for "latest version wins": ``order_col`` with nulls last, then the
    tie columns ascending with nulls last, so the pick never depends on partitioning."""
    first = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in tie_cols]


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "version_rank") -> DataFrame:
    """Number each key's versions 1, 2, ... in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str, descending: bool = True,
                tie_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the greatest ``order_col`` (nulls last), ties to the row
    whose other columns, in schema order, are smallest (nulls last).

    Written as ``row_number() = 1`` so Spark plans a partial ``WindowGroupLimit``
    before the shuffle: each task keeps one row per key before rows move, which
    also bounds the cost of a key with very many versions.
    """
    if tie_cols is None:
        tie_cols = [c for c in df.columns if c not in keys and c != order_col]
    ranked = rank_versions(df, keys, latest_first(order_col, descending, tie_cols), "_version_rank")
    return ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")


def filter_transactions(df: DataFrame, status: str | None = None, kind: str | None = None,
                        installments: int | None = None) -> DataFrame:
    """Keep transactions equal to the given status, type and instalment count (unset ones are not tested)."""
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("transaction_status") == status)
    if kind is not None:
        cond = cond & (F.col("transaction_type") == kind)
    if installments is not None:
        cond = cond & (F.col("installments") == installments)
    return df.filter(cond)


def cast_temporal(df: DataFrame, dates: Iterable[str] = (), timestamps: Iterable[str] = ()) -> DataFrame:
    """Type text columns as dates ('YYYY-MM-DD') or zone-less timestamps; anything else becomes null."""
    dates, timestamps = set(dates), set(timestamps)
    return df.select(*[parse_date(c).alias(c) if c in dates else parse_timestamp(c).alias(c) if c in timestamps
                       else F.col(c) for c in df.columns])


def cast_numeric(df: DataFrame, decimals: Iterable[str] = (), integers: Iterable[str] = (),
                 precision: int = 18, scale: int = 3) -> DataFrame:
    """Type plain-number text as ``decimal(precision, scale)`` or as an int rounded half away
    from zero ('3.0' -> 3); anything else becomes null."""
    decimals, integers = set(decimals), set(integers)
    return df.select(*[parse_decimal(c, precision, scale).alias(c) if c in decimals
                       else parse_rounded_int(c).alias(c) if c in integers else F.col(c) for c in df.columns])


def with_neighbours(df: DataFrame, key: str, order_col: str, cols: Sequence[str],
                    partitions: int | None = None) -> DataFrame:
    """Add, for each row, the previous and next row of the same ``key`` in ``order_col``
    order, as structs ``_prev`` and ``_next`` holding ``order_col`` and ``cols`` (null at
    the ends).

    Rows are range-partitioned on (key, order), so one key with a huge number of
    rows is spread over several tasks instead of forming one window group. Each
    range is scanned in order on its own; the rows at range boundaries take their
    neighbour from the small table of every range's first and last rows.
    ``order_col`` must be unique within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    fields = [key, order_col, *cols]
    row = F.struct(*[F.col(c) for c in fields])
    # Stored once: range limits are sampled anew whenever the plan runs, and both
    # the scan and the boundary table below must see the same ranges.
    ranged = materialize_table(df.repartitionByRange(n, F.col(key), F.col(order_col))
                               .withColumn("_range", F.spark_partition_id()), fresh_path(spark, "ranges"))
    w = Window.partitionBy("_range").orderBy(key, order_col)
    local = ranged.withColumn("_p", F.lag(row).over(w)).withColumn("_n", F.lead(row).over(w))
    # One row per non-empty range: its first and last rows (at most ``n`` rows).
    bounds = ranged.groupBy("_range").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    wb = Window.orderBy("_range")
    edges = bounds.select("_range", F.lag("_last").over(wb).alias("_before"),
                          F.lead("_first").over(wb).alias("_after"))
    joined = local.join(F.broadcast(edges), "_range", "left")
    prev = F.coalesce(F.col("_p"), F.col("_before"))
    nxt = F.coalesce(F.col("_n"), F.col("_after"))
    keep = [F.col(c) for c in df.columns]

    def same_key(s: Column) -> Column:
        return F.when(s.getField(key) == F.col(key), F.struct(*[s.getField(c).alias(c) for c in [order_col, *cols]]))

    return joined.select(*keep, same_key(prev).alias("_prev"), same_key(nxt).alias("_next"))
