"""Exact top-k search by inner product over an impact-ordered index.

Vectors are integers. Each component is an impact, split into quantised levels:
its nearest multiple of a coarse step, what that leaves in multiples of a finer
step, and so on. Queries are scored one level at a time, largest impacts first.
After each level the norms of what is left bound every score from both sides;
a vector is given up only when its upper bound is below the k-th best lower
bound. Those that remain possible are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.sources.tables import fresh_path, materialize_table

BLOCK_ROWS = 2048
LEVELS = (8, 1)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best partners of every query row among all other rows.

    Components become ``floor(scale * x)``; the score is their inner product,
    ties go to the smaller id. Every row but the query's own is a candidate, also
    one that repeats its id. Rows whose vector is null or holds a null or
    non-finite component take no part; missing trailing components count as 0.

    Queries and candidates are dealt out in blocks of about 2,048 rows; each pair
    of blocks is one unit of work that keeps at most ``k`` rows per query.
    Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    usable = vector.isNotNull() & ~F.coalesce(F.exists(vector, lambda x: (
        x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))), F.lit(True))
    rows = vectors.filter(usable).select(
        F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("impacts"),
        F.monotonically_increasing_id().alias("place"))
    rows = materialize_table(rows, fresh_path(spark, "vectors"))
    n_all, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks = lambda n: max(1, -(-n // BLOCK_ROWS))

    def dealt(part: DataFrame, n: int, name: str) -> DataFrame:
        return (part.groupBy(F.pmod(F.xxhash64("place"), F.lit(n)).alias(f"{name}_block"))
                .agg(F.collect_list(F.struct("id", "place", "impacts")).alias(name)))

    queries = dealt(rows.filter("is_query"), n_blocks(n_queries), "queries")
    against = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks(n_queries) - 1).cast("long")))
    pairs = (dealt(rows, n_blocks(n_all), "candidates").withColumn("queries_block", against)
             .join(queries, "queries_block").select("queries", "candidates"))
    best = pairs.mapInArrow(_best_of_block(k), "query_place long, query_id long, vec_id long, place long, score long")
    order = Window.partitionBy("query_place").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "place")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(block: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids (null as the largest), row places and impacts of a block, padded to ``width``."""
    lists = block.field("impacts")
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(block), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    ids = block.field("id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
    return ids, block.field("place").to_numpy(zero_copy_only=False), out


def _levels(impacts: np.ndarray) -> list[np.ndarray]:
    """Impacts split into multiples of falling steps that add up to them."""
    out, left = [], impacts
    for step in LEVELS:
        part = (left + step // 2) // step * step
        out.append(part)
        left = left - part
    return out


def _best_of_block(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _search(batch.column(0)[i].values, batch.column(1)[i].values, k)
    return run


def _search(queries: pa.StructArray, candidates: pa.StructArray, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` candidates of one block for each query of another, exactly."""
    widest = lambda block: int(max([0, *np.asarray(block.field("impacts").value_lengths())]))
    width = max(widest(queries), widest(candidates))
    query_ids, query_places, q = _matrix(queries, width)
    ids, places, c = _matrix(candidates, width)
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(width, 1)
    kind = np.float64 if largest < 2**52 else np.int64  # doubles hold these sums exactly
    q_norm = np.sqrt((q.astype(np.float64) ** 2).sum(axis=1))[:, None]
    scores, left, q = np.zeros((len(q), len(c)), dtype=kind), c, q.astype(kind)
    own = query_places[:, None] == places[None, :]
    possible = ~own
    for part in _levels(c):
        scores += q @ part.T.astype(kind)
        left = left - part
        slack = q_norm * np.sqrt((left.astype(np.float64) ** 2).sum(axis=1))[None, :] * (1 + 1e-9)
        if len(c) > k + 1:
            lower = np.where(own, -np.inf, scores - slack)
            kth = np.partition(lower, len(c) - k, axis=1)[:, len(c) - k]
            possible &= scores + slack >= kth[:, None]
        if possible.sum() <= 4 * k * len(q):
            break
    row, col = np.nonzero(possible)
    exact = np.zeros(len(row), dtype=np.int64)
    for at in range(0, len(row), 1 << 17):
        piece = slice(at, at + (1 << 17))
        exact[piece] = np.einsum("ij,ij->i", q[row[piece]], c[col[piece]].astype(kind))
    order = np.lexsort((places[col], ids[col], -exact, row))
    row, col, exact = row[order], col[order], exact[order]
    first = np.searchsorted(row, np.arange(len(q)))
    keep = np.arange(len(row)) - first[row] < k
    row, col, exact = row[keep], col[keep], exact[keep]
    null = np.iinfo(np.int64).max
    yield pa.RecordBatch.from_arrays(
        [pa.array(query_places[row]), pa.array(query_ids[row], mask=query_ids[row] == null),
         pa.array(ids[col], mask=ids[col] == null), pa.array(places[col]), pa.array(exact)],
        ["query_place", "query_id", "vec_id", "place", "score"])


def top_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best partners of every 20th vector among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_matches(vectors, F.col("vec_id") % 20 == 0)
