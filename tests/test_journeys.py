"""Channel removal and rolling reach against brute force (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from campaignlens.plans.journeys import channel_removal_effect
from campaignlens.plans.reach import reach_summaries, rolling_reach

AS_OF = dt.datetime(2026, 7, 1)
EVENTS = ("event_id string, campaign_id string, customer_id string, event_date timestamp_ntz, event_type string, "
          "channel string")


def chance(moves: dict, gone=()) -> float:
    """Chance of getting from start to converted, by following the chain step by step."""
    at, won = {"start": 1.0}, 0.0
    for _ in range(3000):
        ahead = defaultdict(float)
        for state, p in at.items():
            total = sum(moves[state].values())
            for after, n in moves[state].items():
                if after == "converted":
                    won += p * n / total
                elif after != "lost" and after not in gone:
                    ahead[after] += p * n / total
        at = ahead
    return won


def test_channel_removal_matches_a_walk(spark):
    draw, start = random.Random(8), dt.datetime(2026, 3, 1)
    events, bought, paths = [], [], defaultdict(Counter)
    for i in range(60):
        customer, steps = f"C{i}", []
        for n in range(draw.choice([1, 2, 5])):
            steps.append((start + dt.timedelta(hours=draw.randrange(300)), f"E{i:02}{n}", draw.choice(["sms", "app", None, "null"])))
        steps.sort(key=lambda s: s[:2])
        events += [(e, "X", customer, at, "sent", channel) for at, e, channel in steps]
        buys = start + dt.timedelta(hours=draw.randrange(300)) if draw.random() < 0.5 else None
        bought += [("X", customer, buys + dt.timedelta(hours=h)) for h in (0, 5)] if buys else []
        path = ["start", *[(c,) for at, _, c in steps if buys is None or at <= buys], "converted" if buys else "lost"]
        for a, b in zip(path, path[1:]):
            paths[a][b] += 1
    won = {c for _, c, _ in bought}
    corrected = spark.createDataFrame([("X", f"C{i}", int(f"C{i}" in won)) for i in range(60)] + [("Y", "C1", 0)],
                                      "campaign_id string, customer_id string, is_converted int")
    got = channel_removal_effect(corrected, spark.createDataFrame(events + [("E", "Y", "C1", start, "sent", "sms")], EVENTS),
                                 spark.createDataFrame(bought, "campaign_id string, customer_id string, transaction_date timestamp_ntz"),
                                 AS_OF).collect()
    whole = chance(paths)
    assert whole == pytest.approx(len(won) / 60)
    want = {("X", c): (1 - chance(paths, {(c,)}) / whole, (whole - chance(paths, {(c,)})) * 60) for c in ("sms", "app", None, "null")}
    found = {(r.campaign_id, r.channel): (r.removal_effect, r.lost_conversions) for r in got}
    assert found.pop(("Y", "sms")) == (None, 0)
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_rolling_reach_is_near_exact_counts(spark):
    draw, start = random.Random(2), dt.datetime(2026, 5, 1)
    events = [(f"E{i}", draw.choice("XY"), f"C{int(draw.random() ** 2 * 9000)}", start + dt.timedelta(hours=draw.randrange(24 * 20)),
               draw.choice(["sent", "sent", "opened"]), draw.choice(["sms", "app", None])) for i in range(20_000)]
    events += [("late", "Z", "C1", start + dt.timedelta(days=59), "sent", "sms"), ("no", "Z", "C1", None, "sent", "sms")]
    want = defaultdict(set)
    for _, campaign, customer, at, kind, channel in events:
        if kind == "sent" and at:
            for day in range(28):
                end = at.date() + dt.timedelta(days=day)
                if end <= AS_OF.date():
                    for group in (("campaign_channel", campaign, channel), ("campaign", campaign, None), ("channel", None, channel), ("all", None, None)):
                        want[end, *group].add(customer)
    got = rolling_reach(reach_summaries(spark.createDataFrame(events, EVENTS), AS_OF), AS_OF.date()).collect()
    found = {tuple(r)[:4]: r.est_customers for r in got}
    assert len(got) == len(found) and found.keys() == want.keys()
    for group, customers in want.items():
        assert found[group] == pytest.approx(len(customers), rel=0.05 if len(customers) > 100 else 1e-3)
