"""Source mixing against an iterative version of the targets (all rows are made up)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from campaignlens.llm.mixing import mix_sources, word_count


def targets_by_rounds(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / total for s in order}
        over = {s for s in order if s not in full and out[s] > most * sizes[s] + 1e-9}
        if not over:
            return out
        full |= over


def test_targets_and_sizes(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "B", "ä", "b", None, "hot", "hot", "hot"]), "w " * rng.randint(0, 60), 0.7, "x")
            for i in range(4000)] + [(5000, "tiny", "one two", 1.0, "x"), (5001, "none", None, None, "x"),
                                     (None, "a", "odd row", -1.0, "x"), (None, "a", "odd row", -1.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, q double, bin string")
    run = lambda seed=0: mix_sources(docs.repartition(5), word_count(), F.col("q"), seed=seed)
    got = run().collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 and r.bin == "x" for r in got)
    sizes = {}
    for r in got:
        assert r.size == len((r.text or "").split())
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = targets_by_rounds(sizes)
    for s, size in sizes.items():
        mine = [r for r in got if r.source == s]
        assert all(r.source_size == size and abs(r.target - want[s]) < 1e-6 * (1 + want[s]) for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - want[s]) <= max(r.size for r in mine)
    assert sorted(map(str, run().collect())) == sorted(map(str, got))
    assert sorted(map(str, run(1).collect())) != sorted(map(str, got))


def test_better_documents_come_first(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"),
                                     F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.2).alias("q"))
    rows = mix_sources(docs, F.lit(1), F.col("q"), weights=(1,), share=0.3, max_epochs=1).groupBy("q").agg(
        F.avg("copies").alias("taken")).collect()
    taken = {r.q: r.taken for r in rows}
    assert taken[1.0] > 2.5 * taken[0.2]


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs, word_count()).collect() == []
