"""Specialised operators against brute-force answers on small inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from campaignlens.operators.approximate import approx_distinct, approx_quantiles, heavy_hitters
from campaignlens.operators.graph import bipartite_components
from campaignlens.operators.joins import period_join
from campaignlens.operators.sampling import bernoulli_sample


def test_period_join_matches_brute_force(spark):
    rng = random.Random(3)
    periods = [("P1", dt.date(2026, 1, 5), dt.date(2026, 1, 9)), ("P2", dt.date(2026, 1, 9), dt.date(2026, 1, 9)),
               ("P2", dt.date(2026, 1, 1), dt.date(2026, 1, 2)),  # repeated key: union of periods
               ("P3", dt.date(2026, 1, 20), dt.date(2026, 1, 10))]  # reversed: covers nothing
    ts = [dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 14)) for _ in range(400)]
    ts += [dt.datetime(2026, 1, 9), dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 2)]
    facts = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "id long, ts timestamp_ntz")
    cal = spark.createDataFrame(periods, "k string, s date, e date")
    for whole in (True, False):
        got = {(r.id, r.k) for r in period_join(facts, "ts", cal, ["k"], "s", "e", whole_last_day=whole).collect()}
        want = set()
        for i, t in enumerate(ts):
            for k, s, e in periods:
                lo = dt.datetime.combine(s, dt.time())
                hi_ok = (t < dt.datetime.combine(e, dt.time()) + dt.timedelta(days=1)) if whole \
                    else (t <= dt.datetime.combine(e, dt.time()))
                if s <= e and t >= lo and hi_ok:
                    want.add((i, k))
        assert got == want


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    keys = ["hot"] * 3000 + [f"k{rng.randrange(0, 40)}" for _ in range(6000)] + [f"r{i}" for i in range(3000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "merchant_id string").repartition(6)
    got = {r.merchant_id: r.est_share for r in heavy_hitters(df, "merchant_id", 0.01, capacity=200).collect()}
    n = len(keys)
    true = {k: keys.count(k) / n for k in set(keys)}
    for k, share in true.items():
        if share >= 0.01:
            assert k in got
    for k, est in got.items():
        assert true[k] >= 0.01 - 1 / 201 and abs(est - true[k]) <= 1 / 201 + 1e-12


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(9)
    vals = [rng.lognormvariate(10, 1) for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    row = approx_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).collect()[0]
    n = len(vals)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert sum(x <= v for x in vals) >= (q - 0.01) * n
        assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_approx_distinct_exact_when_small(spark):
    df = spark.range(0, 30000).select((F.col("id") % 3).alias("g"), (F.col("id") % 97).alias("v"))
    got = {r.g: r.e for r in df.groupBy("g").agg(approx_distinct("v").alias("e")).collect()}
    assert got == {0: 97.0, 1: 97.0, 2: 97.0}


def test_bernoulli_sample_reproducible_and_within_bounds(spark):
    df = spark.range(0, 200000).select(F.col("id").cast("string").alias("tid"), (F.col("id") % 4).alias("s"))
    a = bernoulli_sample(df, "tid", 0.01, 42)
    b = bernoulli_sample(df.repartition(13), "tid", 0.01, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for r in a.groupBy("s").count().collect():
        assert abs(r["count"] - 0.01 * 50000) <= 3 * (0.01 * 50000) ** 0.5 + 1


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(f"c{rng.randrange(60)}", f"k{rng.randrange(70)}") for _ in range(80)]
    edges += [(f"c{i}", f"k{i}-{j}") for i in range(60, 90) for j in range(2)]  # chains of single owners
    edges += [(f"c{i}", "kchain") for i in (90, 91)] + [("c91", "kz"), ("c92", "kz")]
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, k in edges:
        a, b = find(c), find("#" + k)
        parent[a] = b
    groups: dict[str, list[str]] = {}
    for c in {c for c, _ in edges}:
        groups.setdefault(find(c), []).append(c)
    want = {c: min(members) for members in groups.values() for c in members}
    df = spark.createDataFrame(edges, "customer_id string, card_id string")
    got = {r.customer_id: r.component for r in bipartite_components(df, "customer_id", "card_id").collect()}
    assert got == want


def test_expand_counts_in_chunks(spark):
    from campaignlens.operators.aggregates import expand_counts
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 7)], "k string, n long")
    got = expand_counts(df, "n", chunk=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"a": 25, "b": 1, "c": 7}


def test_building_blocks(spark):
    from campaignlens.operators.aggregates import event_flags
    from campaignlens.operators.cleaning import cast_numeric, cast_temporal, filter_transactions
    from campaignlens.operators.joins import attach_period_transactions, lookup_campaign_period
    txt = spark.createDataFrame([("2026-01-02", "2026-01-02 03:04:05", "3.0", "1.5"),
                                 ("2026/01/02", "x", "tres", "abc")], "d string, ts string, n string, a string")
    typed = cast_numeric(cast_temporal(txt, dates=["d"], timestamps=["ts"]), decimals=["a"], integers=["n"]).collect()
    assert typed[0].d == dt.date(2026, 1, 2) and typed[0].n == 3 and str(typed[0].a) == "1.500"
    assert typed[1].d is None and typed[1].ts is None and typed[1].n is None and typed[1].a is None
    t = spark.createDataFrame([("T1", "C1", dt.datetime(2026, 1, 5), 3, "approved", "purchase"),
                               ("T2", "C1", dt.datetime(2026, 2, 5), 3, "approved", "refund")],
                              "transaction_id string, customer_id string, transaction_date timestamp_ntz, "
                              "installments int, transaction_status string, transaction_type string")
    assert [r.transaction_id for r in filter_transactions(t, "approved", "purchase", 3).collect()] == ["T1"]
    cohort = spark.createDataFrame([("X", "C1"), ("Y", "C1"), ("Z", "C2")], "campaign_id string, customer_id string")
    cal = spark.createDataFrame([("X", dt.date(2026, 1, 1), dt.date(2026, 1, 10)),
                                 ("Y", dt.date(2026, 3, 1), dt.date(2026, 3, 2))],
                                "campaign_id string, start_date date, end_date date")
    joined = attach_period_transactions(lookup_campaign_period(cohort, cal), t)
    got = sorted((r.campaign_id, r.transaction_id) for r in joined.collect())
    assert got == [("X", "T1"), ("Y", None), ("Z", None)]
    flags = event_flags(t, ["customer_id"], {"refunded": F.col("transaction_type") == "refund"}).collect()
    assert [(r.customer_id, r.refunded) for r in flags] == [("C1", 1)]


def test_neighbours_match_a_window_across_ranges(spark):
    from pyspark.sql import Window
    from campaignlens.operators.cleaning import with_neighbours
    rows = [("hot", i, i % 3) for i in range(2000)] + [(f"k{i}", j, j) for i in range(50) for j in range(3)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): (r._prev.t if r._prev else None, r._prev.v if r._prev else None,
                        r._next.t if r._next else None)
           for r in with_neighbours(df, "k", "t", ["v"], partitions=16).collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): (r.pt, r.pv, r.nt) for r in df.select(
        "k", "t", F.lag("t").over(w).alias("pt"), F.lag("v").over(w).alias("pv"),
        F.lead("t").over(w).alias("nt")).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    from campaignlens.operators.graph import bipartite_components, connected_components

    chain = [(f"c{i:03}", f"card{j}") for i in range(300) for j in (i, i + 1)]
    chain += [("z1", "own"), ("z2", None), (None, "own")]
    got = bipartite_components(spark.createDataFrame(chain[::-1], "customer string, card string"), "customer", "card")
    labels = {r.customer: r.component for r in got.collect()}
    assert labels == {f"c{i:03}": "c000" for i in range(300)} | {"z1": "z1"}
    none = connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long"), "a", "b")
    assert none.collect() == []
