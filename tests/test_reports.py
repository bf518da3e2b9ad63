"""Campaign reports on extracts small enough to work out by hand, read from CSV files."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from campaignlens import jobs
from campaignlens.plans.warehouse import build_warehouse, table_fingerprint
from campaignlens.settings import FINAL_TABLES, RAW_COLUMNS

# Made-up rows. Campaign X runs from 1 to 10 May and reaches A and B. A buys in its
# last second, B one second later; C buys in its time without having been reached.
PURCHASE = dict(card_id="K", merchant_id="M", currency="CLP", transaction_status="approved",
                transaction_type="purchase", installments="3")
EXTRACTS = {
    "raw_customers": [dict(customer_id=c, created_at="2020-01-01 00:00:00", birth_date="1990-01-01", gender="f",
                           region="RM", city="Santiago", customer_status="active", risk_segment="low",
                           income_range="mid") for c in "ABCD"],
    "raw_merchants": [dict(merchant_id="M", merchant_name="Shop", merchant_category="food", region="RM", city="S")],
    "raw_campaigns": [dict(campaign_id="X", campaign_name="May", start_date="2026-05-01", end_date="2026-05-10",
                           campaign_type="t", target_product="card")],
    "raw_campaign_events": [
        dict(event_id="E1", campaign_id="X", customer_id="A", event_date="2026-05-01", event_type="sent", channel="sms"),
        dict(event_id="E2", campaign_id="X", customer_id="B", event_date="2026-05-01", event_type="sent", channel="email"),
        dict(event_id="E3", campaign_id="X", customer_id="A", event_date="2026-05-02", event_type="opened", channel="sms")],
    "raw_transactions": [
        dict(PURCHASE, transaction_id="T1", customer_id="A", amount="50", transaction_date="2026-04-30 12:00:00"),
        dict(PURCHASE, transaction_id="T2", customer_id="A", amount="100", transaction_date="2026-05-10 23:59:59"),
        dict(PURCHASE, transaction_id="T3", customer_id="B", amount="70", transaction_date="2026-05-11 00:00:00"),
        dict(PURCHASE, transaction_id="T4", customer_id="C", amount="10", transaction_date="2026-05-05 12:00:00")],
}


@pytest.fixture(scope="module")
def extracts() -> str:
    folder = tempfile.mkdtemp(prefix="reports-")
    for table, rows in EXTRACTS.items():
        with open(os.path.join(folder, f"{table}.csv"), "w", encoding="utf-8", newline="") as f:
            writer = csv.DictWriter(f, RAW_COLUMNS[table])
            writer.writeheader()
            writer.writerows(rows)
    return folder


def test_campaign_funnel(spark, extracts):
    assert [tuple(r) for r in jobs.campaign_funnel(spark, extracts).collect()] == [("X", 2, 1, 0, 1)]


def test_channel_performance(spark, extracts):
    rows = jobs.channel_performance(spark, extracts).collect()
    assert sorted(map(tuple, rows)) == [("X", "email", 1, 0, 0), ("X", "sms", 1, 1, 1)]


def test_campaign_lift(spark, extracts):
    r = jobs.campaign_lift(spark, extracts).first()
    assert (r.impacted, r.impacted_buyers, r.control, r.control_buyers, r.lift) == (2, 1, 2, 1, 1.0)


def test_campaign_period_comparison(spark, extracts):
    rows = {r.period: (r.buyers, r.transactions, r.total_amount)
            for r in jobs.campaign_period_comparison(spark, extracts).collect()}
    assert rows == {"pre": (1, 1, Decimal(50)), "during": (1, 1, Decimal(100)), "post": (1, 1, Decimal(70))}


def test_warehouse_is_equal_from_csv_and_parquet(spark, small_dir):
    root = tempfile.mkdtemp(prefix="csv-warehouse-")
    for table, columns in RAW_COLUMNS.items():
        (spark.read.parquet(f"{small_dir}/{table}.parquet").select(*columns).write
         .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{root}/csv/{table}.csv"))
    as_of = dt.datetime(2026, 7, 1)
    for source, out in ((small_dir, "a"), (f"{root}/csv", "b")):
        build_warehouse(spark, source, f"{root}/{out}", as_of)
    for name in FINAL_TABLES:
        a, b = (table_fingerprint(spark.read.parquet(f"{root}/{out}/{name}")).first() for out in "ab")
        assert a == b, name
