"""Approximate summaries with bounded memory per group.

All of them aggregate partially inside each task (mergeable sketches or
summaries), so a group holding a large share of the rows never has to be
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str | Column, lg_nom_entries: int = 14) -> Column:
    """Aggregate: estimated distinct count from a theta sketch, as a double.

    The sketch keeps every hash until it holds ``2**lg_nom_entries`` of them, so
    counts below that are exact; above, the relative standard error is about
    ``1 / sqrt(2**lg_nom_entries)`` (0.8% for the default).
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nom_entries)).cast("double")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` (rank error at most 1 / ``accuracy``)."""
    qs = F.percentile_approx(F.col(value).cast("double"), list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(qs.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _frequent_items_partition(key: str, capacity: int):
    """Misra-Gries summary of ``key`` over one partition, fed Arrow batch by batch.

    After each batch the counters above the (capacity + 1)-th largest are kept,
    reduced by it; every true count is underestimated by at most
    rows / (capacity + 1), and at most ``capacity`` counters are held.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].dropna().value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype(str), "_count": counters.values.astype("int64")})
    return run


def heavy_hitters(df: DataFrame, key: str, min_share: float, capacity: int = 2000) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with estimated shares.

    Each task keeps a Misra-Gries summary of at most ``capacity`` counters; the
    summaries are merged by a partially aggregated sum. Estimated shares are at
    most 1 / (capacity + 1) below the true share, so keys are reported when the
    estimate reaches ``min_share - 1 / (capacity + 1)``: every key at
    ``min_share`` appears, and none below ``min_share - 1 / (capacity + 1)``.
    """
    rows = df.select(key).filter(F.col(key).isNotNull())
    summaries = rows.mapInPandas(_frequent_items_partition(key, capacity), f"{key} string, _count long")
    merged = summaries.groupBy(key).agg(F.sum("_count").alias("_count"))
    total = rows.select(F.count(F.lit(1))).scalar()
    shares = merged.select(key, (F.col("_count").cast("double") / total.cast("double")).alias("est_share"))
    return shares.filter(F.col("est_share") >= F.lit(min_share - 1.0 / (capacity + 1)))
