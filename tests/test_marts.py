"""The conversion marts on a hand-derived example (made-up customers and campaigns)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from campaignlens.plans import marts, staging
from tests.helpers import raw

AS_OF = dt.datetime(2026, 6, 30)

EVENTS = [  # event_id, campaign, customer, date, type
    ("E1", "MAIN", "C1", "2026-05-05 09:00:00", "sent"),
    ("E2", "MAIN", "C1", "2026-05-05 10:00:00", "opened"),
    ("E3", "MAIN", "C1", "2026-05-05 11:00:00", "clicked"),
    ("E4", "MAIN", "C2", "2026-05-05 09:00:00", "sent"),
    ("E5", "MAIN", "C2", "2030-01-01 00:00:00", "opened"),
    ("E6", "MAIN", "C3", "2026-05-05 09:00:00", "sent"),
    ("E7", "MAIN", "C4", "2026-05-05 09:00:00", "opened"),
    ("E8", "MAIN", "C5", "2026-05-20 09:00:00", "sent"),
    ("E9", "MAIN", "C6", "2026-05-05 09:00:00", "sent"),
    ("E10", "OTHER", "C1", "2026-04-10 09:00:00", "sent"),
]
TXNS = [  # id, customer, date, amount, installments, status, type
    ("TX1", "C1", "2026-05-06 10:00:00", "100", "3", "approved", "purchase"),
    ("TX2", "C1", "2026-05-25 00:00:00", "50", "3", "approved", "purchase"),
    ("TX3", "C1", "2026-04-15 10:00:00", "30", "3", "approved", "purchase"),
    ("TX4", "C2", "2026-05-25 15:00:00", "70", "3", "approved", "purchase"),
    ("TX5", "C3", "2026-05-10 10:00:00", "40", "3", "approved", "refund"),
    ("TX6", "C4", "2026-05-10 10:00:00", "90", "3", "approved", "purchase"),
    ("TX7", "C5", "2026-05-06 10:00:00", "20", "3", "approved", "purchase"),
    ("TX8", "C5", "2026-05-07 10:00:00", "500", "6", "approved", "purchase"),
    ("TX9", "C5", "2026-05-08 10:00:00", "600", "3", "rejected", "purchase"),
    ("TX10", "C6", "2026-05-09 10:00:00", "-10", "3", "approved", "purchase"),
]

M6 = {  # impacted, interacted, converted, amount, transactions, average ticket
    ("MAIN", "C1"): (1, 1, 1, 450, 2, 225.0),
    ("MAIN", "C2"): (1, 1, 0, 0, 0, 0.0),
    ("MAIN", "C3"): (1, 0, 0, 40, 1, 40.0),
    ("MAIN", "C5"): (1, 0, 1, 20, 1, 20.0),
    ("MAIN", "C6"): (1, 0, 1, -10, 1, -10.0),
    ("OTHER", "C1"): (1, 0, 0, 30, 1, 30.0),
}
X1 = {
    ("MAIN", "C1"): (1, 1, 1, 150, 2, 75.0),
    ("MAIN", "C2"): (1, 0, 1, 70, 1, 70.0),
    ("MAIN", "C3"): (1, 0, 0, 0, 0, 0.0),
    ("MAIN", "C5"): (1, 0, 1, 20, 1, 20.0),
    ("MAIN", "C6"): (1, 0, 0, 0, 0, 0.0),
    ("OTHER", "C1"): (1, 0, 1, 30, 1, 30.0),
}


@pytest.fixture(scope="module")
def example(spark):
    events = raw(spark, "raw_campaign_events", [
        dict(event_id=e, campaign_id=c, customer_id=u, event_date=d, event_type=t, channel="email")
        for e, c, u, d, t in EVENTS])
    txns = raw(spark, "raw_transactions", [
        dict(transaction_id=i, customer_id=u, card_id="K" + u, merchant_id="M1", transaction_date=d,
             amount=a, currency="CLP", installments=n, transaction_status=s, transaction_type=t)
        for i, u, d, a, n, s, t in TXNS])
    campaigns = raw(spark, "raw_campaigns", [
        dict(campaign_id="MAIN", campaign_name="main", start_date="2026-05-05", end_date="2026-05-25",
             campaign_type="installments", target_product="credit_card"),
        dict(campaign_id="OTHER", campaign_name="other", start_date="2026-04-10", end_date="2026-04-20",
             campaign_type="installments", target_product="credit_card")])
    customers = raw(spark, "raw_customers", [
        dict(customer_id=f"C{i}", created_at="2020-01-01 00:00:00", birth_date="1990-01-01",
             risk_segment="low") for i in range(1, 7)])
    merchants = raw(spark, "raw_merchants", [dict(merchant_id="M1", merchant_name="m", merchant_category="food")])
    dim_c = staging.stg_customers(customers, AS_OF)
    cal = staging.stg_campaigns(campaigns)
    fact_t = marts.fact_transaction(staging.stg_transactions(txns, AS_OF), dim_c, staging.stg_merchants(merchants))
    fact_e = marts.fact_campaign_event(staging.stg_campaign_events(events), dim_c, cal)
    return fact_e, fact_t, cal


def _as_dict(df):
    return {(r.campaign_id, r.customer_id): (r.is_impacted, r.is_interacted, r.is_converted,
                                             r.total_3csi_amount, r.total_3csi_transactions, r.avg_ticket_3csi)
            for r in df.collect()}


def _expected(table):
    return {k: (a, b, c, Decimal(d).quantize(Decimal("0.001")), e, f) for k, (a, b, c, d, e, f) in table.items()}


def test_mart_as_coded(example):
    fact_e, fact_t, cal = example
    got = _as_dict(marts.mart_campaign_conversion(fact_e, fact_t, cal, campaign_id="MAIN"))
    assert got == _expected(M6)


def test_mart_from_cleaned_events_matches(example, spark):
    fact_e, fact_t, cal = example
    cleaned = fact_e.select("event_id", "campaign_id", "customer_id", "event_date", "event_type", "channel")
    got = _as_dict(marts.mart_campaign_conversion(cleaned, fact_t, cal, campaign_id="MAIN", events_are_cleaned=True))
    assert got == _expected(M6)


def test_corrected_mart(example):
    fact_e, fact_t, cal = example
    got = _as_dict(marts.campaign_conversion_corrected(fact_e, fact_t, cal, AS_OF))
    assert got == _expected(X1)


def test_mart_schema(example):
    fact_e, fact_t, cal = example
    df = marts.mart_campaign_conversion(fact_e, fact_t, cal, campaign_id="MAIN")
    assert df.schema.simpleString() == (
        "struct<campaign_id:string,customer_id:string,is_impacted:int,is_interacted:int,is_converted:int,"
        "total_3csi_amount:decimal(38,3),total_3csi_transactions:bigint,avg_ticket_3csi:double>")


def test_mart_plan_has_no_cartesian_product(example):
    fact_e, fact_t, cal = example
    plan = marts.campaign_conversion_corrected(fact_e, fact_t, cal, AS_OF)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
