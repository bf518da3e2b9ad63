"""A fixed-size bitmap of hashes that every task can test its rows against.

It thins rows out before a shuffle: a hash in the set always passes, others pass
rarely. Callers decide exactly afterwards, so a full bitmap (more hashes than it
was sized for) costs speed and never changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

BITS = 26


def broadcast_bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Broadcast 2**bits bits in which the 64-bit values of ``column`` are marked.

    The driver receives at most 2**(bits - 6) rows of 16 bytes, however many
    hashes there are.
    """
    at = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = (hashes.select(F.shiftright(at, 6).alias("word"),
                           F.expr("1L").alias("one"), at.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("marks"))).toArrow()
    marks = np.zeros(1 << (bits - 6), dtype=np.uint64)
    marks[words.column("word").to_numpy()] = words.column("marks").to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(marks)


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the set."""
    bits = len(bitmap).bit_length() + 5
    at = hashes >> np.uint64(64 - bits)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def may_hold(bitmap: Broadcast):
    """A column function that tells whether a 64-bit hash may be in the set."""
    @F.arrow_udf(BooleanType())
    def test(hashes: pa.Array) -> pa.Array:
        return pa.array(marked(bitmap.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))
    return test
