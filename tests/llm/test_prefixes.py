"""Prefix trees against a plain count over all openings (all chat turns are made up for the tests)."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from campaignlens.llm.prefixes import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(str(conv))
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below), len(leaves),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                  hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_equals_plain_tree(spark, shards):
    draw = random.Random(shards)
    chats = {}
    for conv in range(0, 400):
        # A third of all conversations are equal, others share openings; some go on for long.
        chats[conv] = ([("user", "hi"), ("assistant", "hello")] if conv % 3 == 0 else
                       [(draw.choice(["user", ""]), draw.choice(["", "a", "é🙂", "bcd"])) for _ in range(draw.choice([1, 2, 3, 30]))])
    rows = [(c, t, role or None, text or None, "clash") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    chats |= {1000: [], 1001: []}
    messages = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", None)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in chats] + [(5,), (None,)], "conv_id long")
    got = conversation_prefixes(messages, ids, shards=shards).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_tree(chats)


def test_turns_without_number_come_first(spark):
    rows = [(1, 1, "user", "second", None), (1, None, "user", "first", None), (2, 7, "user", "first", None),
            (2, 8, "user", "second", None), (3, 1, "user", "first", None), (3, 1, "user", "first", None)]
    got = {tuple(r)[:7] for r in conversation_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0, None, 3, 1, 2, 16), (1, 1, 1, 3, 2, 2, 16), (1, 2, 1, 2, 0, 1, 6), (3, 2, 1, 1, 0, 1, 0)}


def test_empty(spark):
    assert conversation_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
