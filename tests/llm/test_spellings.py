"""Spelling variants against a comparison of all pairs of words (words and texts are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from campaignlens.llm import spellings
from campaignlens.llm.spellings import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("leaf", [4096, 40])
def test_equals_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(spellings, "LEAF_WORDS", leaf)
    monkeypatch.setattr(spellings, "SMALL_LEAF", 8)
    draw = random.Random(leaf)
    words = {"".join(draw.choices("abcé×ÿ", k=draw.choice([6, 6, 7, 8]))) for _ in range(700)}
    words |= {"aaaaaa" + "b" * i for i in range(9)} | {"x" * 300, "x" * 299 + "y", "x" * 301}
    counts = {w: draw.choice([5, 6, 30, 200, 1000, 30000]) for w in words}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == plain_variants(counts) and len(got) == len(counts)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Kitten KITTEN kittens'kitten short", "Ünüsual ünüsual Ÿnaught naïveté7naïveté", "", None, "kitten" * 9]
    got = count_words(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")).collect()
    assert {tuple(r) for r in got} == {("kitten", 3), ("kittens", 1), ("Ünüsual", 1), ("ünüsual", 1), ("naught", 1),
                                       ("naïveté", 2), ("kitten" * 9, 1)}


def test_empty(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
