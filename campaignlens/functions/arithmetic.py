"""Safe ratios used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double when the denominator is positive, else 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")) \
        .otherwise(F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed).

    On zone-less timestamps the difference is wall-clock time, independent of the
    session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def wall_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp, by the calendar and
    clock alone: the session time zone and its clock changes play no part."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
            + F.second(ts))
