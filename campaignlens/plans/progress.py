"""What each morning's run would have reported per campaign from the rows loaded by then.

Nothing is recomputed per day. Every version of a transaction or event is known as the
newest one for a span of days; a span changes its customer's state on its first day and
changes it back on the day after its last. Adding the changes up in day order gives each
customer's state and, from the state's changes, each campaign's figures on every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.operators.cleaning import (
    cast_numeric,
    filter_transactions,
    keep_latest,
    latest_first,
    rank_versions,
)
from campaignlens.operators.joins import period_join
from campaignlens.plans.marts import dated_events, qualifying_purchases
from campaignlens.plans.staging import (
    _event_columns,
    _transaction_columns,
    event_keys_ok,
    event_valid,
    transaction_keys_ok,
    transaction_valid,
)
from campaignlens.settings import CAMPAIGN_INSTALLMENTS, INTERACTION_TYPES, LOAD_TS

FIGURES = ("impacted", "interacted", "converted", "total_amount")


def first_run_day(ts: Column) -> Column:
    """The first day whose 00:00:00 is not before ``ts``."""
    day = ts.cast("date")
    return F.when(ts > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def newest_spans(versions: DataFrame, key: str, order_col: str) -> DataFrame:
    """Versions that were ever the newest loaded one of their ``key``, with the days on which
    they were: from ``since`` until before ``until`` (null: still).

    ``versions`` come with ``since``, the first day that sees them. One version per key and
    day is kept before a key's rows meet, so a key has at most one row per day.
    """
    ties = [c for c in versions.columns if c not in (key, order_col, "since")] + ["since"]
    daily = keep_latest(versions, [key, "since"], order_col)
    ranked = rank_versions(daily, [key], latest_first(order_col, tie_cols=ties), "_rank")
    by_day = Window.partitionBy(key).orderBy("since")
    best_before = F.min("_rank").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    newest = (ranked.withColumn("_before", best_before)
              .filter(F.col("_before").isNull() | (F.col("_rank") < F.col("_before"))))
    return newest.withColumn("until", F.lead("since").over(by_day)).drop("_rank", "_before")


def _changes(rows: DataFrame, ts_col: str, **amounts: Column) -> DataFrame:
    """Each row's ``amounts`` on the first day that counts it, and their negatives on the
    first day that no longer does."""
    seen = rows.withColumn("since", F.greatest("since", first_run_day(F.col(ts_col)))) \
        .filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    return seen.select("campaign_id", "customer_id", F.inline(F.array(
        F.struct(F.col("since").alias("run_day"), *[a.alias(n) for n, a in amounts.items()]),
        F.struct(F.col("until").alias("run_day"), *[(-a).alias(n) for n, a in amounts.items()])))) \
        .filter(F.col("run_day").isNotNull())


def campaign_daily_progress(raw_events: DataFrame, raw_txns: DataFrame, campaigns: DataFrame, as_of: dt.datetime,
                            days_after: int = 22, installments: int = CAMPAIGN_INSTALLMENTS) -> DataFrame:
    """Customers reached, interacting and converted and their qualifying spend, per campaign
    and run day, as a run at 00:00:00 of that day over the rows loaded by then reports them.

    Run days go from the day after a campaign's start to ``days_after`` days after its end,
    and not beyond ``as_of``. The raw extracts come with ``load_ts``; rows without one were
    never loaded. A cancelled or moved purchase lowers the figures from the day on which
    its new version arrives.
    """
    since = first_run_day(F.col(LOAD_TS)).alias("since")
    events = newest_spans(raw_events.filter(event_keys_ok() & F.col(LOAD_TS).isNotNull())
                          .select(*_event_columns(), since), "event_id", "event_date")
    txns = newest_spans(raw_txns.filter(transaction_keys_ok() & F.col(LOAD_TS).isNotNull())
                        .select(*_transaction_columns(), since), "transaction_id", "transaction_date")
    approved = cast_numeric(filter_transactions(txns.filter(transaction_valid(as_of)), status="approved"),
                            decimals=["amount"], integers=["installments"])
    bought = period_join(qualifying_purchases(approved, installments)
                         .select("customer_id", "transaction_date", "amount", "since", "until"),
                         "transaction_date", campaigns, ["campaign_id"], "start_date", "end_date")
    contact_changes = _changes(dated_events(events.filter(event_valid()), as_of), "event_date",
                               sends=(F.col("event_type") == "sent").cast("int"),
                               reactions=F.col("event_type").isin(list(INTERACTION_TYPES)).cast("int"))
    spend_changes = _changes(bought, "transaction_date", buys=F.lit(1), amount=F.col("amount"))
    parts = ["sends", "reactions", "buys", "amount"]
    daily = (contact_changes.unionByName(spend_changes, allowMissingColumns=True).fillna(0, parts[:3])
             .groupBy("campaign_id", "customer_id", "run_day")
             .agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in parts]))
    by_day = Window.partitionBy("campaign_id", "customer_id").orderBy("run_day")
    state = daily.select("campaign_id", "customer_id", "run_day", *[F.sum(p).over(by_day).alias(p) for p in parts])
    reached = F.col("sends") > 0
    figures = state.select(
        "campaign_id", "customer_id", "run_day", reached.cast("bigint").alias("impacted"),
        (reached & (F.col("reactions") > 0)).cast("bigint").alias("interacted"),
        (reached & (F.col("buys") > 0)).cast("bigint").alias("converted"),
        F.when(reached, F.col("amount")).otherwise(0).cast("decimal(38,3)").alias("total_amount"))
    moves = figures.select("campaign_id", "run_day", *[
        (F.col(f) - F.coalesce(F.lag(f).over(by_day), F.lit(0))).alias(f) for f in FIGURES])
    return _running_totals(moves, _run_days(campaigns, as_of, days_after))


def _run_days(campaigns: DataFrame, as_of: dt.datetime, days_after: int) -> DataFrame:
    spans = campaigns.groupBy("campaign_id").agg(
        F.date_add(F.min("start_date"), 1).alias("first"),
        F.least(F.date_add(F.max("end_date"), days_after), F.lit(as_of.date())).alias("last"))
    return spans.filter("first <= last").select("campaign_id", F.explode(F.sequence("first", "last")).alias("run_day"))


def _running_totals(moves: DataFrame, run_days: DataFrame) -> DataFrame:
    """Sums of ``moves`` up to each of ``run_days``; one row per campaign and day by now."""
    per_day = (moves.groupBy("campaign_id", "run_day").agg(*[F.sum(f).alias(f) for f in FIGURES])
               .unionByName(run_days.withColumn("reported", F.lit(True)), allowMissingColumns=True))
    so_far = Window.partitionBy("campaign_id").orderBy("run_day")
    totals = [F.coalesce(F.sum(f).over(so_far), F.lit(0)).cast("decimal(38,3)" if f == "total_amount" else "bigint")
              .alias(f) for f in FIGURES]
    return per_day.select("campaign_id", "run_day", *totals, "reported").filter("reported").drop("reported")
