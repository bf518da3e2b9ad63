"""Connected components by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.sources.tables import fresh_path, materialize_table


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of ``links`` with the smallest node it is connected to.

    Each round first links every node's larger neighbours to the smallest node
    around it, then every node's smaller neighbours likewise. Paths shrink by a
    constant factor a round, so a chain of n nodes takes about log n rounds; the
    loop ends when a round changes nothing, never earlier. A round stores its
    links in the shared work folder, which cuts the lineage. Nodes with very many
    neighbours are reduced by a grouped minimum; no pairs of neighbours are
    formed. Links with a null end or equal ends connect nothing.

    Returns (``node``, ``component``), one row per node that has a link.
    """
    spark = links.sparkSession
    store = lambda df: materialize_table(df, fresh_path(spark, "components"))
    ends = links.filter(F.col(left) != F.col(right))
    pairs = store(ends.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct())
    state = _fingerprint(pairs)
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        larger = (pairs.join(lowest, pairs["b"] == lowest["node"])
                  .select("a", F.least("b", "low").alias("b")).distinct())
        first = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = larger.join(first, larger["a"] == first["node"])
        pairs = store(smaller.select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                       F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                     .alias("pair")).select("pair.*").filter("a != b").distinct())
        before, state = state, _fingerprint(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _fingerprint(pairs: DataFrame) -> tuple:
    """A count and an order-free hash of the links, equal only if a round changed nothing."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each ``left`` node with the smallest ``left`` id of its connected component.

    ``edges`` links left nodes (customers) to right nodes (cards). The customers
    of a card are linked to its smallest customer, so a card with very many
    customers costs one link each, not all pairs.

    Returns (``left``, ``component``), also for left nodes that share nothing.
    """
    e = edges.select(left, right).filter(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    e = materialize_table(e, fresh_path(edges.sparkSession, "memberships"))
    first = e.groupBy(F.col(right).alias("shared")).agg(F.min(left).alias("first"))
    labels = connected_components(e.join(first, F.col(right) == F.col("shared")), left, "first")
    return (e.select(left).distinct().join(labels, F.col(left) == F.col("node"), "left")
            .select(left, F.coalesce("component", left).alias("component")))
