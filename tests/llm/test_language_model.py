"""Language-model scores: exact counts, a proper distribution, held-out gain (all texts are made up)."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from campaignlens.llm.language_model import (CHOICES, CLASSES, DAMPING, FEATURES, ClassModel, _features, _tokens,
                                             score_texts)
from campaignlens.llm.words import blocks


def corpus():
    rng = random.Random(6)
    suffix = {"a": ["ka", "to", "mi"], "b": ["sch", "ung", "keit"]}
    rows = []
    for i in range(900):
        kind = rng.choice("ab")
        words = ["".join(rng.choice("xyzuvw") for _ in range(rng.randint(0, 2))) + rng.choice(suffix[kind])
                 for _ in range(rng.randint(1, 60))]
        rows.append((i, " ".join(w.title() if rng.random() < 0.1 else w for w in words)))
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (None, "ka to"), (5, "ka to"), (1003, "É unseen ÉTÉ")]


def test_scores(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, word int")
    got = score_texts(docs.repartition(3, "doc_id"), F.col("doc_id") % 7 == 2, F.coalesce(F.col("doc_id") % 5, F.lit(0)))
    got = got.collect()
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    tokens = [(i, (lower(t).split() + [0])) for i, t in rows]
    counts = Counter(w for i, ws in tokens if i is None or i % 7 != 2 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((str(i), len(ws), sum(counts[w] > 0 for w in ws),
                   round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws), 6)) for i, ws in tokens)
    assert sorted((str(r.id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    held = [r for r in got if r.held_out]
    assert len(held) > 100 and sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_chances_of_classes_sum_to_one():
    rng = np.random.default_rng(0)
    model = ClassModel.untrained(rng.integers(1, 9, CLASSES), 0)
    weights = [rng.normal(size=(CHOICES, 1 << model.bits)).astype(np.float32) for _ in range(FEATURES)]
    model = ClassModel(model.shares, weights, model.bits)
    for context in rng.integers(0, 2**32, (5, FEATURES), dtype=np.uint32):
        every = np.repeat(context[:, None], CLASSES, axis=1)
        assert abs(model.chances(every, np.arange(CLASSES)).sum() - 1) < 1e-4


def direct_scores(texts, trains):
    """The model computed token by token, choice by choice, with plain dictionaries."""
    rows = []
    for text in texts:
        block = next(blocks(pa.array([text])))
        words, classes, first = _tokens(block)
        rows.append(list(zip(words.tolist(), classes.tolist(), _features(words, first).T)))
    seen = Counter((w, c) for row, known in zip(rows, trains) if known for w, c, _ in row)
    mass = [1] * CLASSES
    for (_, c), n in seen.items():
        mass[c] += n + 1
    buckets = ClassModel.untrained(np.ones(CLASSES), sum(seen.values())).buckets
    weights = []

    def choices(c, features):
        low, high = 0, CLASSES
        for i in range(CHOICES):
            middle = (low + high) // 2
            odds = math.log(sum(mass[middle:high]) / sum(mass[low:middle]))
            keys = [(i, int(buckets(i, f, np.int64(c)))) for f in features]
            odds += sum(w.get(k, 0) for w, k in zip(weights, keys))
            yield 1 / (1 + math.exp(-odds)), c >= middle, keys
            low, high = (middle, high) if c >= middle else (low, middle)

    for nth in range(FEATURES):
        met, found, expected = Counter(), Counter(), Counter()
        for row, known in zip(rows, trains):
            for _, c, features in row if known else []:
                for upper, truth, keys in choices(c, features):
                    met[keys[nth]] += 1
                    found[keys[nth]] += truth
                    expected[keys[nth]] += upper
        weights.append({})
        for k, n in met.items():
            usual = DAMPING * expected[k] / n
            weights[-1][k] = (math.log((found[k] + usual) / (expected[k] + usual))
                              - math.log((n - found[k] + DAMPING - usual) / (n - expected[k] + DAMPING - usual)))
    return [sum(math.log10((seen[w, c] + 1) / mass[c]) + sum(math.log10(upper if truth else 1 - upper)
                                                             for upper, truth, _ in choices(c, features))
                for w, c, features in row) for row in rows]


def test_scores_equal_a_direct_calculation(spark):
    texts = ["the cat saw the dog", "the dog saw a cat", "", "a bird sang", "the cat saw a bird", "The unknown fox"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = score_texts(docs.repartition(3), F.col("doc_id") >= 4, F.col("doc_id") % 2).orderBy("id").collect()
    want = direct_scores(texts, [i < 4 for i in range(len(texts))])
    assert np.allclose([r.score for r in got], want, atol=1e-3)


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(False), F.lit(0)).collect() == []
