"""Benchmark leaks: verbatim, re-punctuated and re-parameterised passages (all texts are made up)."""

from __future__ import annotations

import random

from campaignlens.llm.leaks import benchmark_matches, drop_leaks

ITEM = ("A train leaves the station with 40 passengers and travels 120 km to the old harbour where Anna waits for 40 "
        "minutes before Peter calls Anna again.")
PAIR = "Then Anna gives Peter an apple and Anna hands Peter a second apple."
SUM = "Tom has 3 apples. Ann has 5 apples. How many apples do they have together now?"
DENSE = "Add 12 and 15 and 18 and 21 and 24 and 27 and 30."
SHORT = "Which river crosses the old town?"


def test_matches(spark):
    rng = random.Random(4)
    noise = lambda n: " ".join("".join(rng.choice("aeiklmnorst") for _ in range(5)) for _ in range(n))
    reworded = ITEM.replace("40", "75").replace("120 km", "9 miles").replace("Anna", "Olga").replace("Peter", "Émile")
    texts = {1: f"{noise(30)}. {ITEM} {noise(40)}", 2: f"{noise(9)} {ITEM.upper().replace(',', ' -')} x",
             3: f"{noise(30)}. {reworded} {noise(3)}", 4: "Then Olga gives Peter an apple and Anna hands Olga a second apple.", 5: noise(500),
             6: " ".join(ITEM.split()[:12]), 7: f"{noise(5)} which river\ncrosses the OLD town {noise(5)}", 8: None,
             9: "", 10: "Heat " * 40 + "7 " * 40,
             12: SUM.replace("Tom", "Bob").replace("Ann", "Eve").replace("3", "8"), 13: f"{noise(3)} " + DENSE.replace("2", "9"),
             15: " ".join(str(i * i) for i in range(90)), 16: f"{noise(4)} but Eve has 3 apples. " + SUM.split(". ", 1)[1],
             11: "Then Olga gives Ida an apple and Olga hands Ida a second apple."}
    docs = spark.createDataFrame(list(texts.items()) + [(1, texts[1])], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, SHORT), (3, "too short"), (4, None), (5, "Heat " * 20), (6, PAIR),
                                   (7, SUM), (8, DENSE), (9, " ".join(map(str, range(50))))],
                                  "item_id long, text string")
    got = {(r.id, r.item_id): r.reworded for r in benchmark_matches(docs.repartition(3), items).collect()}
    assert got == {(1, 1): False, (2, 1): False, (3, 1): True, (7, 2): False, (10, 5): False, (11, 6): True,
                   (12, 7): True, (13, 8): True, (16, 7): False}
    kept = sorted(r.doc_id for r in drop_leaks(docs, items).collect())
    assert kept == [4, 5, 6, 8, 9, 15]
    assert drop_leaks(docs, items.filter("false")).count() == len(texts) + 1
    assert benchmark_matches(docs.filter("false"), items).count() == 0
