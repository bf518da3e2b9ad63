"""Approximate, sampled, graph and model jobs checked against exact answers or
held-out accuracy on the extract sets (the small set and the odd one)."""

from __future__ import annotations

import os

import pytest

from campaignlens import jobs
from campaignlens.plans.oracles import with_cleaning_steps
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def _exact(source, body):
    return duck(source).execute(with_cleaning_steps(body)).fetchall()


def test_daily_reach_within_bounds(spark, source):
    exact = {(c, d): n for c, d, n in _exact(source, """
        SELECT campaign_id, CAST(event_date AS DATE), count(DISTINCT customer_id) FROM stg_campaign_events
        WHERE event_type = 'sent' AND event_date IS NOT NULL GROUP BY 1, 2""")}
    got = {(r.campaign_id, r.day): r.est_customers for r in jobs.approx_daily_reach(spark, source).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n <= 100 else abs(got[k] - n) <= 0.05 * n


def test_ticket_quantiles_rank_error(spark, source):
    amounts: dict = {}
    for cat, a in _exact(source, """SELECT merchant_category, CAST(amount AS DOUBLE) FROM fact_transaction
                                     WHERE transaction_type = 'purchase' AND amount IS NOT NULL"""):
        amounts.setdefault(cat, []).append(a)
    got = {r.merchant_category: r for r in jobs.approx_ticket_quantiles(spark, source).collect()}
    assert set(got) == set(amounts)
    for cat, vals in amounts.items():
        n = len(vals)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_heavy_merchants(spark, source):
    rows = _exact(source, """SELECT merchant_id, count(*)::DOUBLE / sum(count(*)) OVER () FROM fact_transaction
                             WHERE merchant_id IS NOT NULL GROUP BY 1""")
    share = dict(rows)
    got = {r.merchant_id: r.est_share for r in jobs.approx_heavy_merchants(spark, source).collect()}
    assert {m for m, s in share.items() if s >= 0.01} <= set(got)
    for m, est in got.items():
        assert share[m] >= 0.005 and abs(est - share[m]) <= 0.001


def test_stratified_sample_bounds(spark, source):
    sizes = dict(_exact(source, "SELECT merchant_category, count(*) FROM fact_transaction GROUP BY 1"))
    sample = jobs.stratified_transaction_sample(spark, source)
    rows = sample.collect()
    assert len({r.transaction_id for r in rows}) == len(rows)
    counts: dict = {}
    for r in rows:
        counts[r.merchant_category] = counts.get(r.merchant_category, 0) + 1
    for cat, n in sizes.items():
        k = counts.get(cat, 0)
        assert abs(k - 0.01 * n) <= 3 * (0.01 * n) ** 0.5 + 1
    again = jobs.stratified_transaction_sample(spark, source)
    assert sample.exceptAll(again).count() == 0


def test_shared_card_groups_match_union_find(spark, source):
    edges = _exact(source, """SELECT customer_id, card_id FROM stg_transactions
                              UNION SELECT customer_id, card_id FROM stg_cards""")
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, k in edges:
        parent[find(("c", c))] = find(("k", k))
    groups: dict = {}
    for c in {c for c, _ in edges}:
        groups.setdefault(find(("c", c)), []).append(c)
    want = {c: (min(m), len(m)) for m in groups.values() if len(m) >= 2 for c in m}
    got = {r.customer_id: (r.group_id, r.group_size) for r in jobs.shared_card_groups(spark, source).collect()}
    assert got == want


def test_propensity_beats_chance_on_held_out_customers(spark, data_root):
    from campaignlens.operators.learning import auc
    scored = jobs.conversion_propensity(spark, os.path.join(data_root, "sf0.01"))
    held = scored.filter("sample = 'holdout'")
    assert held.count() > 50
    assert auc(held, "propensity", "is_converted") > 0.55


def test_segments_are_stable_and_ordered(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    a = jobs.customer_segments(spark, src)
    b = jobs.customer_segments(spark, src)
    assert a.exceptAll(b).count() == 0
    means = a.groupBy("segment").agg({"total_amount": "avg"}).orderBy("segment").collect()
    assert [r.segment for r in means] == [0, 1, 2, 3]


def test_anomaly_flags_match_brute_force(spark, source):
    import pandas as pd
    rows = _exact(source, """SELECT transaction_id, customer_id, merchant_id, CAST(amount AS DOUBLE) AS a,
                             installments FROM fact_transaction""")
    df = pd.DataFrame(rows, columns=["transaction_id", "customer_id", "merchant_id", "a", "installments"])
    got = {r.transaction_id: set(r.flags) for r in jobs.transaction_anomaly_flags(spark, source).collect()}
    cust = df.groupby("customer_id", dropna=False)
    df["a2"], groups = df["a"] ** 2, {}
    for name, key in (("c", "customer_id"), ("m", "merchant_id")):
        group = df.groupby(key, dropna=False)
        n = group["a"].transform("count") - 1
        mean = (group["a"].transform("sum") - df["a"]) / n
        spread = ((group["a2"].transform("sum") - df["a2"] - n * mean ** 2) / (n - 1)).clip(lower=0) ** 0.5
        df[name + "n"], df[name + "z"] = n, ((df["a"] - mean) / spread.where(spread > 1e-4 * mean.abs())).abs()
    df["isum"], df["icnt"] = cust["installments"].transform("sum"), cust["installments"].transform("count")
    flagged = set()
    for r in df.itertuples():
        f = set()
        if r.cn >= 5 and r.cz > 4:
            f.add("amount_vs_customer")
        if r.mn >= 20 and r.mz > 4:
            f.add("amount_vs_merchant")
        if r.icnt > 5 and pd.notna(r.installments) and r.installments >= 6 \
                and (r.isum - r.installments) / (r.icnt - 1) <= 1.5:
            f.add("instalment_jump")
        if pd.notna(r.a) and r.a < 0:
            f.add("negative_amount")
        if f:
            flagged.add(r.transaction_id)
            assert got.get(r.transaction_id) == f
    assert flagged == set(got)


def test_one_extreme_amount_among_few_is_flagged(spark):
    from campaignlens.plans.analytics import transaction_anomaly_flags
    amounts = [100, 110, 90, 105, 95, 100, 102, 98, 100, 5000]
    rows = [(str(i), "c", f"m{i}", None, float(a), 1) for i, a in enumerate(amounts)]
    txns = spark.createDataFrame(rows, "transaction_id string, customer_id string, merchant_id string, "
                                       "transaction_date timestamp_ntz, amount double, installments int")
    assert [(r.transaction_id, r.flags) for r in transaction_anomaly_flags(txns).collect()] == \
        [("9", ["amount_vs_customer"])]
