"""Grouped and whole-table aggregates used by the marts, checks and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_flag(condition: Column) -> Column:
    """Aggregate: 1 if any row in the group meets ``condition``, else 0."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def conditional_sum(value: Column, condition: Column) -> Column:
    """Aggregate: sum of ``value`` over matching rows, 0 when none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def conditional_distinct_count(id_col: Column, condition: Column) -> Column:
    """Aggregate: distinct non-null ids among matching rows."""
    return F.count_distinct(F.when(condition, id_col))


def count_matching(df: DataFrame, condition: Column, name: str = "violations") -> DataFrame:
    """Whole-table count of rows meeting ``condition``; one row even on empty input."""
    return df.groupBy().agg(F.count_if(F.coalesce(condition, F.lit(False))).cast("bigint").alias(name))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Keys seen on more than one row, with their row count. Null keys form one group."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .filter(F.col(name) > 1))


def spend_summary(df: DataFrame, keys: Sequence[str], amount: str = "amount") -> DataFrame:
    """Grouped total (decimal(38,3)), row count and mean of non-null amounts."""
    return df.groupBy(*keys).agg(
        F.sum(amount).cast("decimal(38,3)").alias("total_amount"),
        F.count(F.lit(1)).alias("num_transactions"),
        (F.sum(amount).cast("double") / F.count(amount).cast("double")).alias("avg_ticket"),
    )


def sort_by_metric(df: DataFrame, metric: str, ties: Sequence[str] = ()) -> DataFrame:
    """Sort by ``metric`` descending (nulls last), then ``ties`` ascending."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])


def top_k(df: DataFrame, metric: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``metric``; planned as a single top-k, not a full sort."""
    return sort_by_metric(df, metric, ties).limit(k)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times (dropping the count column).

    Counts are cut into chunks of at most ``chunk`` copies, and the chunk rows are
    spread over tasks before they expand, so a row standing for very many copies
    is never expanded by a single task. ``df`` is computed once.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    chunks = df.filter(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
    sized = chunks.withColumn("_copies", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = sized.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    return spread.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select(*cols)


def event_flags(df: DataFrame, keys: Sequence[str], flags: dict[str, Column]) -> DataFrame:
    """Per group, a 0/1 column per flag: 1 when any row of the group meets its test."""
    return df.groupBy(*keys).agg(*[any_flag(cond).alias(name) for name, cond in flags.items()])
