"""Carrying a table's own columns through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(df: DataFrame, **keys: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, beside the given key columns.

    Operators work on the keys and on ``row``; whatever else the table holds,
    under whatever names, cannot clash with their working columns.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(whole.alias("row"), *[c.alias(name) for name, c in keys.items()])


def unpack(df: DataFrame, **new: Column) -> DataFrame:
    """The columns packed in ``row`` again, with the ``new`` ones added.

    A new column replaces an original one of the same name, in its place.
    """
    names = df.schema["row"].dataType.names
    return df.select(*[new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in names],
                     *[c.alias(name) for name, c in new.items() if name not in names])
