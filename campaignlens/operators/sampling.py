"""Reproducible row sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_from_key(key: str, seed: int) -> Column:
    """A pseudo-random number in [0, 1) derived from the row's key and ``seed``.

    Unlike ``rand()``, it does not depend on how rows are partitioned or
    ordered, so the same seed and input always give the same sample.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11)
    return bits.cast("double") / F.lit(float(2 ** 53))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Applied row by row, so every stratum of any column is sampled at the same
    rate: a stratum of n rows yields about ``fraction * n`` rows, within the
    binomial spread. Nothing is shuffled.
    """
    return df.filter(uniform_from_key(key, seed) < F.lit(fraction))
