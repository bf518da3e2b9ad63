"""Repeated-passage removal against a brute-force version (all texts are made up)."""

from __future__ import annotations

import random

from campaignlens.llm.repeats import drop_repeated_passages


def brute_force(rows, length):
    holders = {}
    split = [(i, (t or "").split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - length + 1):
            if i is not None:
                key = tuple(words[k:k + length])
                holders[key] = min(i, holders.get(key, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if i is not None and holders[tuple(words[k:k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def run(spark, rows, length=13):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, version string")
    got = drop_repeated_passages(docs.repartition(3), length=length)
    assert got.columns == ["doc_id", "text", "version", "n_words", "n_removed"]
    return sorted(((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in got.collect()),
                  key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("a b c d e f g h i j k l m n ö p".split())
    passages = [[word() for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 30))]
        rows.append((i, rng.choice(["  ", "", "\n"]) + rng.choice([" ", "\n\t", "  "]).join(words)))
    rows += [(7, rows[7][1]), (7, rows[30][1]), (None, rows[9][1]), (200, None), (201, ""), (202, " \n ")]
    assert run(spark, rows) == brute_force(rows, 13)
    assert run(spark, rows, 4) == brute_force(rows, 4)


def test_keeps_spacing_and_first_holder(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"one\n{passage}\ntwo"), (2, f"three\n{passage} four\n"), (3, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert got == {1: f"one\n{passage}\ntwo", 2: "three\nfour\n", 3: None}


def test_empty_table(spark):
    assert run(spark, []) == []


def test_very_long_text(spark):
    text = " ".join(str(i) for i in range(1_200_000))
    got = run(spark, [(1, "5000 5001 " * 3 + text), (2, text + " end")])
    assert [(r[0], r[2], r[3]) for r in got][1] == (2, 1_200_000, "end")
