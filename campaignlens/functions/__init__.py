"""Column-level building blocks: every function takes and returns a ``Column``.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from campaignlens.functions.arithmetic import hours_between, percentage, ratio_or_zero
from campaignlens.functions.parsing import (
    is_plain_number,
    parse_date,
    parse_decimal,
    parse_rounded_int,
    parse_timestamp,
    timestamp_literal,
)

__all__ = [
    "hours_between", "percentage", "ratio_or_zero", "is_plain_number", "parse_date",
    "parse_decimal", "parse_rounded_int", "parse_timestamp", "timestamp_literal",
]
