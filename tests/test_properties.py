"""Properties of the models on the small extract set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignlens.plans.warehouse import Warehouse

AS_OF = dt.datetime(2026, 7, 1)


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return Warehouse.from_directory(spark, small_dir, AS_OF)


@pytest.mark.parametrize("name,keys", [
    ("mart_campaign_conversion", ["campaign_id", "customer_id"]),
    ("campaign_conversion_corrected", ["campaign_id", "customer_id"]),
    ("fact_transaction", ["transaction_id"]),
    ("fact_campaign_event", ["event_id"]),
    ("dim_customer", ["customer_id"]),
    ("stg_accounts", ["account_id"]),
    ("stg_cards", ["card_id"]),
])
def test_keys_are_unique(wh, name, keys):
    df = getattr(wh, name)
    assert df.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("name", ["mart_campaign_conversion", "campaign_conversion_corrected", "fact_transaction",
                                  "quality_report"])
def test_core_plans_stay_in_the_jvm(wh, name):
    plan = getattr(wh, name)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = Warehouse.from_directory(spark, small_dir, AS_OF)
    repartitioned = Warehouse(spark, {k: v.repartition(7) for k, v in a.raws.items()}, AS_OF)
    for name in ("mart_campaign_conversion", "stg_transactions", "stg_merchants"):
        x, y = getattr(a, name), getattr(repartitioned, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_mart_totals_agree_with_category_split(wh):
    from campaignlens.plans import marts, reports
    by_cat = reports.spend_by_merchant_category(
        marts.campaign_transactions(wh.transactions, wh.dim_campaign), wh.campaign_conversion_corrected)
    per_campaign = {r.campaign_id: r.t for r in by_cat.groupBy("campaign_id").agg(F.sum("total_amount").alias("t")).collect()}
    mart = {r.campaign_id: r.t for r in wh.campaign_conversion_corrected.groupBy("campaign_id")
            .agg(F.sum("total_3csi_amount").alias("t")).collect() if r.t != 0}
    assert per_campaign == mart


def test_audit_counts_match_sql(spark, small_dir):
    from campaignlens import jobs
    from campaignlens.plans.oracles import with_cleaning_steps
    from tests.compare import duck
    got = {(r.defect, r.source): r.affected_rows for r in jobs.audit_raw_defects(spark, small_dir).collect()}
    con = duck(small_dir)
    ts = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') " \
         "THEN TRY_CAST({c} AS TIMESTAMP) END"
    checks = {
        ("missing_customer_id", "raw_customers"): "SELECT count(*) FROM n_customers WHERE customer_id IS NULL",
        ("duplicate_transactions", "raw_transactions"):
            "SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM n_transactions WHERE transaction_id IS NOT NULL "
            "GROUP BY transaction_id HAVING count(*) > 1)",
        ("transaction_unknown_card", "raw_transactions"):
            "SELECT count(*) FROM n_transactions t WHERE t.card_id IS NULL OR t.card_id NOT IN "
            "(SELECT card_id FROM n_cards WHERE card_id IS NOT NULL)",
        ("future_transaction", "raw_transactions"):
            f"SELECT count(*) FROM n_transactions WHERE {ts.format(c='transaction_date')} > TIMESTAMP '2026-07-01'",
        ("invalid_event_type", "raw_campaign_events"):
            "SELECT count(*) FROM n_campaign_events WHERE lower(event_type) IS NULL "
            "OR lower(event_type) NOT IN ('sent', 'opened', 'clicked')",
    }
    for key, sql in checks.items():
        assert got[key] == con.execute(with_cleaning_steps(sql)).fetchall()[0][0], key
    casts = {(r.source, r.column_name): r.failures for r in jobs.cast_failures(spark, small_dir).collect()}
    for (source, column), n in casts.items():
        assert got[(f"failed_cast:{column}", source)] == n
