"""Strict parsing of text cells into typed values.

A value parses only when its text has the exact shape stated below and denotes
a real calendar value; anything else becomes null instead of failing the job.
``try_cast`` alone is too lenient (it trims and accepts partial dates), so each
parser checks the shape with a regular expression first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_literal(value: dt.datetime) -> Column:
    """A fixed zone-less time. ``F.lit`` of a datetime has a zone, so comparing it with
    zone-less columns would depend on the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_date(col: Column | str) -> Column:
    """'YYYY-MM-DD' naming a real day, as a date; else null."""
    c = _col(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_timestamp(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' as a zone-less timestamp; else null."""
    c = _col(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_plain_number(col: Column | str) -> Column:
    """True for an optional minus, digits, and an optional point with digits."""
    return _col(col).rlike(NUMBER_PATTERN)


def parse_decimal(col: Column | str, precision: int = 18, scale: int = 3) -> Column:
    """A plain decimal number as ``decimal(precision, scale)``; else null."""
    c = _col(col)
    return F.when(is_plain_number(c), c.try_cast(f"decimal({precision},{scale})"))


def parse_rounded_int(col: Column | str) -> Column:
    """A plain decimal number rounded half away from zero to an int ('3.0' -> 3); else null."""
    c = _col(col)
    exact = c.try_cast("decimal(38,18)")
    return F.when(is_plain_number(c), F.round(exact, 0).try_cast("int"))
