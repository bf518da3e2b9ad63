"""Merchant reports against brute force (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

from campaignlens.plans.merchants import merchant_identity_links, merchant_spend_shifts, next_merchants
from campaignlens.plans.warehouse import Warehouse

PURCHASES = "merchant_id string, customer_id string, transaction_date timestamp_ntz, amount long, transaction_type string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(last + (x != y), row[j] + 1, row[j + 1] + 1)
    return row[-1]


def test_identity_links_match_all_pairs(spark):
    draw = random.Random(3)
    bases = ["".join(draw.choices("abcd e", k=n)).strip() or "x" for n in (1, 5, 9, 10, 11, 19, 20, 30, 59, 95, 105, 240)]
    names = []
    for i in range(260):
        name = list(draw.choice(bases))
        for _ in range(draw.choice([0, 1, 1, 2, 3, 6, 12])):
            at = draw.randrange(len(name) + 1)
            name[at:at + draw.choice([0, 1])] = draw.choice(["", "z", "a"])
        names.append((f"M{i:03}", "".join(name), draw.choice(["Ñuñoa", "nunoa ", "Lota", None, " "])))
    names += [("N1", "Café  Sur", "Lota"), ("N2", "cafe sur", "LOTA"), ("N3", None, "Lota"), ("N4", "", "Lota")]
    plain = {m: (" ".join((n or "").lower().replace("é", "e").split()), (c or "").strip().lower().replace("ñ", "n"))
             for m, n, c in names}
    want = {(a, b, distance(plain[a][0], plain[b][0])) for a in plain for b in plain
            if a < b and plain[a][1] == plain[b][1] != "" and plain[a][0] and plain[b][0]}
    want = {x for x in want if x[2] * 10 <= max(len(plain[x[0]][0]), len(plain[x[1]][0]))}
    got = merchant_identity_links(spark.createDataFrame(names, "merchant_id string, merchant_name string, city string"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100


def plain_shifts(spend: list[float]) -> list[tuple[int, str, float]]:
    found, start = [], 0
    while True:
        usual = [math.log(1 + x) for x in spend[start:start + 28]]
        if len(usual) < 28:
            return found
        mean, spread = statistics.fmean(usual), statistics.pstdev(usual) if len(set(usual)) > 1 else 1
        up = down = 0
        for at in range(start + 28, len(spend)):
            z = (math.log(1 + spend[at]) - mean) / spread
            up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
            if up > 8 or down > 8:
                found.append((at, "up" if up > 8 else "down", statistics.fmean(spend[start:start + 28])))
                start = at + 1
                break
        else:
            return found


def test_spend_shifts_match_day_by_day(spark):
    draw, last = random.Random(5), dt.date(2026, 6, 30)
    rows, want = [], set()
    for shop in range(12):
        first = last - dt.timedelta(days=draw.choice([10, 28, 100, 200]))
        level, spend = 100, []
        for _ in range((last - first).days + 1):
            level = draw.choice([10, 1000, 50_000]) if draw.random() < 0.02 else level
            spend.append(0 if spend and draw.random() < 0.1 else round(level * draw.uniform(0.5, 1.5)) if shop else 70)
        for i, amount in enumerate(spend):
            day = dt.datetime.combine(first + dt.timedelta(days=i), dt.time(draw.randrange(24)))
            rows += [(f"M{shop}", "C", day, part, "purchase") for part in (amount // 2, amount - amount // 2) if amount]
        want |= {(f"M{shop}", first + dt.timedelta(days=at), way, round(usual, 6)) for at, way, usual in plain_shifts(spend)}
    rows += [("M1", "C", dt.datetime(2026, 7, 1), 10**9, "purchase"), ("M1", "C", dt.datetime(2026, 6, 1), 10**9, "refund"), ("M2", "C", dt.datetime(2026, 6, 1), None, "purchase")]
    got = merchant_spend_shifts(spark.createDataFrame(rows, PURCHASES), last).collect()
    assert {(r[0], r[1], r[2], round(r[3], 6)) for r in got} == want and len(got) == len(want) > 10


def test_next_merchants_are_new_and_often_right(spark, data_root):
    source, then, now = os.path.join(data_root, "sf0.1"), dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)
    before, after = (Warehouse.from_directory(spark, source, at, tables=("raw_transactions", "raw_merchants"))
                     for at in (then, now))
    pairs = lambda txns: {tuple(r) for r in txns.select("customer_id", "merchant_id").distinct().collect()}
    bought = lambda wh: wh.approved_transactions.filter("transaction_type = 'purchase'")
    used, shops = pairs(bought(before)), {r[0] for r in before.dim_merchant.select("merchant_id").collect()}
    offers = next_merchants(before.approved_transactions, before.dim_merchant).collect()
    offered = {(r.customer_id, r.merchant_id) for r in offers}
    customers = {c for c, m in used if m in shops}
    assert len(offers) == len(offered) == 10 * len(customers) and not offered & used
    later = pairs(bought(after).filter("transaction_date > '2026-06-01'"))
    later = {(c, m) for c, m in later - used if c in customers and m in shops}
    assert len(later) > 1000 and len(offered & later) / len(later) > 5 * 10 / (len(shops) - 50)


def test_next_merchants_fall_back_on_unused_ones(spark):
    day = dt.datetime(2026, 5, 1)
    txns = spark.createDataFrame([(m, c, day, 1, "purchase") for c, m in (("A", "m1"), ("A", "m2"), ("B", "m1"), ("B", "gone"))],
                                 PURCHASES)
    merchants = spark.createDataFrame([(m,) for m in ("m1", "m2", "m3", "m4", None)], "merchant_id string")
    got = {(r.customer_id, r["rank"]): r.merchant_id for r in next_merchants(txns, merchants).collect()}
    assert got == {("A", 1): "m3", ("A", 2): "m4", ("B", 1): "m2", ("B", 2): "m3", ("B", 3): "m4"}
    assert next_merchants(txns.filter("false"), merchants).count() == 0
