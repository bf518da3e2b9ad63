"""Exact top-k search against brute force (all vectors are made up)."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from campaignlens.llm import nearest
from campaignlens.llm.nearest import top_matches


def brute_force(rows, k):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, v) in enumerate(usable):
        if i is not None and i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), math.inf if j is None else j)
                            for m, (j, w) in enumerate(usable) if m != n)[:k]
            out += [(i, r + 1, None if j == math.inf else j, -s) for r, (s, j) in enumerate(scored)]
    return sorted(map(str, out))


def run(spark, rows, k):
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, place int")
    got = top_matches(df.repartition(3), F.col("vec_id") % 5 == 0, k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(str(tuple(r)) for r in got.collect())


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 60)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, centres[0]) for i in range(60)]
    rows += [(5, centres[1]), (5, centres[1]), (None, centres[0]), (500, None), (505, [None] * 16), (510, []),
             (515, [math.nan] * 16), (520, [math.inf] * 16), (525, [1.0, -2.0]), (530, [1e6] * 16)]
    assert run(spark, rows, 7) == brute_force(rows, 7)


def test_few_rows(spark):
    rows = [(0, [1.0]), (1, [0.5]), (2, [-1.0])]
    assert run(spark, rows, 20) == brute_force(rows, 20)
    assert run(spark, [], 20) == run(spark, rows[:1], 20) == []
