"""Cleaning rules on small made-up extracts, one defect at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from campaignlens.plans import marts, staging
from campaignlens.sources.raw import apply_null_tokens
from campaignlens.settings import RAW_COLUMNS
from tests.helpers import raw

AS_OF = dt.datetime(2026, 7, 1)


def _ids(df, key):
    return sorted(r[key] for r in df.collect())


def test_null_tokens_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("null",), ("",), ("x",), (None,)], "v string")
    got = [r.v for r in apply_null_tokens(df, ["v"]).collect()]
    assert got == [None, " NA", "na", None, None, "x", None]


def test_customers_latest_version_then_birth_date(spark):
    rows = [
        dict(customer_id="A", created_at="2024-01-01 00:00:00", birth_date="1990-01-01", risk_segment="LOW"),
        dict(customer_id="A", created_at="2025-01-01 00:00:00", birth_date="1990-01-01", risk_segment="HIGH"),
        dict(customer_id="B", created_at="2024-01-01 00:00:00", birth_date="1990-01-01"),
        dict(customer_id="B", created_at="2025-01-01 00:00:00", birth_date="2030-01-01"),  # future: drops B
        dict(customer_id="C", created_at=None, birth_date="1980-05-05"),
        dict(customer_id="C", created_at="2020-01-01 00:00:00", birth_date="1981-05-05"),
        dict(customer_id="D", created_at="2030-01-01 00:00:00", birth_date="1970-01-01"),  # future created_at kept
        dict(customer_id="CUST_NO_EXISTE", created_at="2020-01-01 00:00:00", birth_date="1970-01-01"),
        dict(customer_id=None, created_at="2020-01-01 00:00:00", birth_date="1970-01-01"),
        dict(customer_id="E", created_at="2020-01-01 00:00:00", birth_date="1990-02-30"),  # not a real day
    ]
    df = staging.stg_customers(raw(spark, "raw_customers", rows), AS_OF)
    got = {r.customer_id: r for r in df.collect()}
    assert sorted(got) == ["A", "C", "D"]
    assert got["A"].risk_segment == "high"
    assert got["C"].birth_date == dt.date(1981, 5, 5)


def test_accounts_invalid_newest_version_removes_key(spark):
    rows = [
        dict(account_id="A1", customer_id="C", created_at="2020-01-01 00:00:00", status="active"),
        dict(account_id="A1", customer_id="C", created_at="2021-01-01 00:00:00", status="frozen"),
        dict(account_id="A2", customer_id="C", created_at="2020-01-01 00:00:00", status="active"),
        dict(account_id="A2", customer_id="CUST_NO_EXISTE", created_at="2021-01-01 00:00:00", status="active"),
        dict(account_id="A3", customer_id="C", created_at="2020-01-01 00:00:00", status="ActiVe"),
        dict(account_id="A4", customer_id="C", created_at="2020-01-01 00:00:00", status=" active"),
    ]
    df = staging.stg_accounts(raw(spark, "raw_accounts", rows))
    got = {r.account_id: r.status for r in df.collect()}
    assert got == {"A2": "active", "A3": "active"}


def test_equal_timestamps_pick_the_same_row_under_any_partitioning(spark):
    rows = [dict(card_id="K", customer_id=f"C{i}", account_id="A", created_at="2020-01-01 00:00:00",
                 status="active") for i in (5, 3, 9)]
    base = raw(spark, "raw_cards", rows)
    picks = {staging.stg_cards(base.repartition(n)).collect()[0].customer_id for n in (1, 2, 3, 7)}
    assert picks == {"C3"}


def test_merchant_greatest_name_wins(spark):
    rows = [dict(merchant_id="M", merchant_name="Alpha"), dict(merchant_id="M", merchant_name="Zeta"),
            dict(merchant_id="M", merchant_name=None), dict(merchant_id="MERC_NO_EXISTE", merchant_name="x")]
    df = staging.stg_merchants(raw(spark, "raw_merchants", rows))
    assert [(r.merchant_id, r.merchant_name) for r in df.collect()] == [("M", "Zeta")]


def test_campaign_periods(spark):
    rows = [dict(campaign_id="R", start_date="2026-02-01", end_date="2026-01-01"),
            dict(campaign_id="ONE", start_date="2026-02-01", end_date="2026-02-01"),
            dict(campaign_id="OPEN", start_date="2026-02-01", end_date=None),
            dict(campaign_id="CMP_NO_EXISTE", start_date="2026-02-01", end_date="2026-03-01")]
    assert _ids(staging.stg_campaigns(raw(spark, "raw_campaigns", rows)), "campaign_id") == ["ONE"]


def test_events(spark):
    rows = [dict(event_id="E1", campaign_id="X", customer_id="C", event_date="2026-01-01 00:00:00", event_type="bounce"),
            dict(event_id="E2", campaign_id="X", customer_id="C", event_date=None, event_type="SENT"),
            dict(event_id="E3", campaign_id="X", customer_id="C", event_date="2030-01-01 00:00:00", event_type="opened"),
            dict(event_id="E4", campaign_id="CMP_NO_EXISTE", customer_id="C", event_type="sent"),
            dict(event_id="E5", campaign_id="x ", customer_id="C", event_type="clicked")]
    df = staging.stg_campaign_events(raw(spark, "raw_campaign_events", rows))
    assert _ids(df, "event_id") == ["E2", "E3", "E5"]


def test_transactions_and_fact_typing(spark):
    base = dict(customer_id="C", card_id="K", merchant_id="M", currency="CLP", installments="3",
                transaction_status="Approved", transaction_type="PURCHASE", amount="10")
    rows = [
        dict(base, transaction_id="T1", transaction_date="2026-07-01 00:00:01"),  # after as_of
        dict(base, transaction_id="T2", transaction_date="2026-07-01 00:00:00"),  # exactly as_of
        dict(base, transaction_id="TXN9999990001", transaction_date="2026-01-01 00:00:00"),
        dict(base, transaction_id="T3", transaction_date="2026-01-01 00:00:00", amount="-12990"),
        dict(base, transaction_id="T4", transaction_date="2026-01-01 00:00:00", amount="abc", installments="3.0"),
        dict(base, transaction_id="T5", transaction_date="2026-01-01 00:00:00", amount="1.234,50",
             installments="tres"),
        dict(base, transaction_id="T6", transaction_date="2026-01-01 00:00:00", customer_id="UNKNOWN"),
        dict(base, transaction_id="T7", transaction_date="2026-01-01 00:00:00", transaction_status="declined"),
    ]
    stg = staging.stg_transactions(raw(spark, "raw_transactions", rows), AS_OF)
    assert _ids(stg, "transaction_id") == ["T2", "T3", "T4", "T5", "T6"]
    empty = spark.createDataFrame([], "customer_id string, risk_segment string")
    merchants = spark.createDataFrame([], "merchant_id string, merchant_category string")
    fact = {r.transaction_id: r for r in marts.fact_transaction(stg, empty, merchants).collect()}
    assert fact["T3"].amount == Decimal("-12990.000")
    assert fact["T4"].amount is None and fact["T4"].installments == 3
    assert fact["T5"].amount is None and fact["T5"].installments is None
    assert fact["T6"].customer_risk_segment is None


def test_rejects_plus_cleaned_equal_raw(spark, small_dir):
    from campaignlens.sources.raw import read_raw_table
    for table, clean, rejects in [
        ("raw_transactions", lambda r: staging.stg_transactions(r, AS_OF), lambda r: staging.transaction_rejects(r, AS_OF)),
        ("raw_campaign_events", staging.stg_campaign_events, staging.event_rejects),
    ]:
        r = read_raw_table(spark, f"{small_dir}/{table}.parquet", table)
        assert clean(r).count() + rejects(r).count() == r.count()


def test_latest_version_uses_window_group_limit(spark, small_dir):
    from campaignlens.sources.raw import read_raw_table
    r = read_raw_table(spark, f"{small_dir}/raw_transactions.parquet", "raw_transactions")
    plan = staging.stg_transactions(r, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_staging_is_idempotent(spark, small_dir):
    from campaignlens.sources.raw import read_raw_table
    r = read_raw_table(spark, f"{small_dir}/raw_customers.parquet", "raw_customers")
    once = staging.stg_customers(r, AS_OF)
    as_raw = once.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS["raw_customers"]])
    twice = staging.stg_customers(as_raw, AS_OF)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_reject_ranking_is_limited_before_the_shuffle(spark, small_dir):
    from campaignlens.sources.raw import read_raw_table
    r = read_raw_table(spark, f"{small_dir}/raw_transactions.parquet", "raw_transactions")
    plan = staging.transaction_rejects(r, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_reject_reasons_are_found_in_one_join(spark, small_dir):
    from campaignlens.sources.raw import read_raw_table
    for table, rejects in (("raw_transactions", lambda r: staging.transaction_rejects(r, AS_OF)),
                           ("raw_campaign_events", staging.event_rejects)):
        r = read_raw_table(spark, f"{small_dir}/{table}.parquet", table)
        plan = rejects(r)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 1 and plan.count("Relation ") == 2


def test_rejects_of_repeats_nulls_and_equal_versions(spark):
    """Made-up rows: exact repeats, missing texts and versions that differ only in case."""
    ok = dict(customer_id="C", card_id="K", merchant_id="M", transaction_date="2026-01-01 10:00:00",
              transaction_status="approved", transaction_type="purchase")
    rows = [dict(ok, transaction_id="T1")] * 3 + [
        dict(ok, transaction_id="T2"), dict(ok, transaction_id="T2", transaction_status="Approved"),
        dict(ok, transaction_id="T3", transaction_date=None), dict(ok, transaction_id="T3", transaction_date="soon"),
        dict(ok, transaction_id="T4"), dict(ok, transaction_id="T4", transaction_date="2026-08-01 10:00:00"),
        dict(ok, transaction_id="T5", transaction_status=None), dict(ok, transaction_id="T6", transaction_type="gift"),
        dict(ok, transaction_id="TXN9999991"), dict(ok, transaction_id="T1", card_id=None)] + [dict(ok)] * 2 + [{}]
    found = staging.transaction_rejects(raw(spark, "raw_transactions", rows), AS_OF).collect()
    assert sorted((r.transaction_id or "", r.reason, r.transaction_status or "", r.transaction_date or "") for r in found) == sorted([
        ("T1", "superseded", "approved", ok["transaction_date"])] * 2 + [
        ("T1", "bad_reference", "approved", ok["transaction_date"]),
        ("T2", "superseded", "approved", ok["transaction_date"]),
        ("T3", "superseded", "approved", ""), ("T3", "bad_date", "approved", "soon"),
        ("T4", "superseded", "approved", ok["transaction_date"]), ("T4", "future_date", "approved", "2026-08-01 10:00:00"),
        ("T5", "unknown_status", "", ok["transaction_date"]), ("T6", "unknown_type", "approved", ok["transaction_date"]),
        ("TXN9999991", "test_id", "approved", ok["transaction_date"])] + [
        ("", "missing_id", "approved", ok["transaction_date"])] * 2 + [("", "missing_id", "", "")])
    assert staging.transaction_rejects(raw(spark, "raw_transactions", []), AS_OF).count() == 0
