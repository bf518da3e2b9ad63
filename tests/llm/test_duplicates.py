"""Near duplicates against brute force (all texts are made up)."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from campaignlens.llm.darts import signatures
from campaignlens.llm.duplicates import _links_of_guests, drop_near_duplicates, duplicate_classes, text_similarity


def runs(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = runs(a), runs(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def brute_classes(texts):
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and label[i] != label[j] and (texts[i] == texts[j] or similarity(texts[i], texts[j]) >= 0.8):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def corpus():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))
    texts, bases = {}, [[word() for _ in range(n)] for n in (3, 6, 30, 80, 150, 400)]
    for i in range(240):
        words = list(rng.choice(bases)) if rng.random() < 0.7 else [word() for _ in range(rng.randint(1, 200))]
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    return texts | {300: "", 301: "", 302: " ", 303: "la la la la la la la", 304: "la la la la la la la la"}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    one, two = rng.integers(0, 2**63, 3000), rng.integers(0, 2**63, 1000)
    a, b = np.r_[one, one[:500]], np.r_[one[:2500], two]
    elements = np.r_[a, b, two[:1]].astype(np.uint64)
    rows = np.r_[np.zeros(len(a), int), np.ones(len(b), int), [3]]
    found = signatures(rows, elements, 4)
    assert abs((found[0] == found[1]).mean() - 2500 / 4500) < 0.15
    assert (found[2] == 2**64 - 1).all() and (found[3] != 2**64 - 1).all()
    again = signatures(np.zeros(len(a), int), elements[:len(a)], 1)
    assert (again[0] == found[0]).all()


def test_classes_match_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.id: r.class_id for r in duplicate_classes(docs).collect()}
    assert got == brute_classes(texts)


def test_exact_similarity(spark):
    texts = list(corpus().values())
    pairs = [(texts[i], texts[(i * 7) % len(texts)]) for i in range(len(texts))]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(text_similarity("a", "b")).collect()]
    assert np.allclose(got, [similarity(a, b) for a, b in pairs])


def test_one_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "x"), (1, text + " end", "y"), (1, text + " end", "y"), (2, text, "z"), (4, None, "n"),
            (5, None, "n"), (None, "other text", "o"), (6, "lone", "l")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(map(str, [rows[1], *rows[4:]]))
    assert drop_near_duplicates(docs.filter("false")).collect() == []


def test_crowded_buckets_match_brute_force(spark):
    """Pairs whose buckets are full of texts with the same boilerplate."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    shared, texts = [word() for _ in range(300)], {}
    for i in range(0, 200, 2):
        pair = [word() for _ in range(7)]
        for j in (i, i + 1):
            texts[j] = " ".join(shared + pair + [word() for _ in range(32)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert similarity(texts[0], texts[1]) > 0.8 > similarity(texts[0], texts[2])
    got = {r.id: r.class_id for r in duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in texts}


def test_only_links_leave_a_part():
    """Made-up near copies, each too far from the others: no pair is handed on, however many there are."""
    rng = random.Random(3)
    shared = [f"w{i}" for i in range(200)]
    texts = [" ".join(shared + [f"x{rng.random()}" for _ in range(30)]) for _ in range(60)]
    texts[41] = texts[40] + " end"
    assert 0.72 < similarity(texts[0], texts[1]) < 0.8 < similarity(texts[40], texts[41])
    rows = [(1, 0, guest, key, key, text) for guest in (False, True) for key, text in enumerate(texts)]
    part = pa.table(dict(zip(("band", "part", "guest", "key", "component", "text"), zip(*rows))))
    found = [tuple(r.values()) for batch in _links_of_guests(0.8)(part.to_batches(7)) for r in batch.to_pylist()]
    assert sorted(found) == [(40, 41), (41, 40)]
