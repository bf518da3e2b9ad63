"""Dimensions, facts and the campaign conversion marts.

The conversion mart is computed without pairing each event with each
transaction. Events are reduced to one row per (campaign, customer); the
customer's qualifying transactions are matched to campaign periods through a
day-keyed hash join against the (small, size-checked) campaign calendar and
reduced to one row per (campaign, customer) as well; then the two aggregates
are joined. A customer with very many transactions is therefore folded into a
single row by partial aggregation before any shuffle on the customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.arithmetic import ratio_or_zero
from campaignlens.operators.aggregates import any_flag
from campaignlens.operators.cleaning import cast_numeric, drop_future_rows, filter_transactions
from campaignlens.operators.joins import enrich_with_dimension, period_join
from campaignlens.settings import CAMPAIGN_INSTALLMENTS, INTERACTION_TYPES, MAIN_CAMPAIGN, RAW_COLUMNS

CUSTOMER_COLUMNS = ["customer_id", "created_at", "birth_date", "gender", "region", "city",
                    "customer_status", "risk_segment", "income_range"]
MERCHANT_COLUMNS = ["merchant_id", "merchant_name", "merchant_category", "region", "city"]
CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "start_date", "end_date",
                    "campaign_type", "target_product"]
FACT_TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "card_id", "merchant_id",
                            "transaction_date", "amount", "currency", "installments",
                            "transaction_status", "transaction_type", "customer_risk_segment",
                            "merchant_category"]
FACT_EVENT_COLUMNS = ["event_id", "campaign_id", "customer_id", "event_date", "event_type",
                      "channel", "customer_risk_segment", "campaign_start_date", "campaign_end_date"]
MART_COLUMNS = ["campaign_id", "customer_id", "is_impacted", "is_interacted", "is_converted",
                "total_3csi_amount", "total_3csi_transactions", "avg_ticket_3csi"]


def dim_customer(stg: DataFrame) -> DataFrame:
    """The customer dimension: cleaned customers, one row per id, no history."""
    return stg.select(*CUSTOMER_COLUMNS)


def dim_merchant(stg: DataFrame) -> DataFrame:
    """The merchant dimension: cleaned merchants, one row per id."""
    return stg.select(*MERCHANT_COLUMNS)


def dim_campaign(stg: DataFrame) -> DataFrame:
    """The campaign dimension: the cleaned calendar."""
    return stg.select(*CAMPAIGN_COLUMNS)


def approved_transactions(stg: DataFrame, merchants: DataFrame | None = None) -> DataFrame:
    """Approved transactions of every type with typed amount and instalments, plus the
    merchant's category when ``merchants`` is given. The merchant master is a
    fixed-size table whose scan statistics are small, so the planner broadcasts
    it (below ``spark.sql.autoBroadcastJoinThreshold``) and the transactions are
    not shuffled for it; a master that outgrew the threshold would be joined
    with a shuffle instead.

    This is the fact without the customer attribute: reports that do not read
    the customer's segment use it and skip a shuffle of all transactions on the
    customer key.
    """
    approved = cast_numeric(filter_transactions(stg, status="approved").select(*RAW_COLUMNS["raw_transactions"]),
                            decimals=["amount"], integers=["installments"])
    if merchants is None:
        return approved
    return enrich_with_dimension(approved, merchants, "merchant_id",
                                 {"merchant_category": "merchant_category"})


def fact_transaction(stg: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Approved transactions of every type with typed amount and instalments, plus the
    customer's risk segment and the merchant's category (null when unmatched).

    Join strategies are left to the planner's size statistics: the fixed-size
    merchant master is broadcast; the customer dimension grows with the data and
    is broadcast only while its statistics stay below the threshold, otherwise
    joined by a shuffle in which AQE splits skewed customer partitions.
    """
    with_category = approved_transactions(stg, merchants)
    with_segment = enrich_with_dimension(with_category, customers, "customer_id",
                                         {"risk_segment": "customer_risk_segment"})
    return with_segment.select(*FACT_TRANSACTION_COLUMNS)


def fact_campaign_event(stg: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every cleaned event with the customer's risk segment and its campaign's dates.

    A campaign id repeated in the calendar would repeat its events, as a plain
    left join does.
    """
    with_segment = enrich_with_dimension(stg, customers, "customer_id",
                                         {"risk_segment": "customer_risk_segment"})
    with_dates = enrich_with_dimension(with_segment, campaigns, "campaign_id",
                                       {"start_date": "campaign_start_date",
                                        "end_date": "campaign_end_date"})
    return with_dates.select(*FACT_EVENT_COLUMNS)


def _engagement(events: DataFrame, campaigns: DataFrame | None = None) -> DataFrame:
    """Per (campaign, customer) with a send: number of events and interaction flag.

    With ``campaigns``, the event count is multiplied by how many calendar rows
    carry the campaign id (at least 1), which is how often the event fact
    repeats each event; the multiplication happens after aggregation, on one
    row per pair.
    """
    pairs = (events.groupBy("campaign_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("n_events"),
                  any_flag(F.col("event_type") == "sent").alias("has_sent"),
                  any_flag(F.col("event_type").isin(list(INTERACTION_TYPES))).alias("is_interacted"))
             .filter(F.col("has_sent") == 1).drop("has_sent"))
    if campaigns is None:
        return pairs
    rows = campaigns.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_calendar_rows"))
    return (pairs.join(rows, "campaign_id", "left")
            .withColumn("n_events", F.col("n_events") * F.coalesce(F.col("_calendar_rows"), F.lit(1)))
            .drop("_calendar_rows"))


def _period_spend(txns: DataFrame, campaigns: DataFrame, whole_last_day: bool) -> DataFrame:
    """Per (campaign, customer): summed amount, transaction count and purchase flag of the
    customer's transactions inside the campaign's period (each transaction once per campaign,
    even when the calendar repeats a campaign id)."""
    matched = period_join(txns.select("customer_id", "transaction_date", "amount", "transaction_type"),
                          "transaction_date", campaigns, ["campaign_id"], "start_date", "end_date",
                          whole_last_day=whole_last_day)
    return (matched.groupBy("campaign_id", "customer_id")
            .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("n_txn"),
                 any_flag(F.col("transaction_type") == "purchase").alias("has_purchase")))


def _finish(pairs: DataFrame, spend: DataFrame, total: F.Column, converted: F.Column) -> DataFrame:
    joined = pairs.join(spend, ["campaign_id", "customer_id"], "left")
    n = F.coalesce(F.col("n_txn"), F.lit(0)).cast("bigint")
    amount = F.coalesce(total, F.lit(0)).cast("decimal(38,3)")
    return joined.select(
        "campaign_id", "customer_id", F.lit(1).alias("is_impacted"),
        F.col("is_interacted").cast("int").alias("is_interacted"),
        F.when(converted, 1).otherwise(0).alias("is_converted"),
        amount.alias("total_3csi_amount"), n.alias("total_3csi_transactions"),
        ratio_or_zero(amount, n).alias("avg_ticket_3csi"))


def mart_campaign_conversion(events: DataFrame, txns: DataFrame, campaigns: DataFrame,
                             campaign_id: str = MAIN_CAMPAIGN,
                             installments: int = CAMPAIGN_INSTALLMENTS,
                             events_are_cleaned: bool = False) -> DataFrame:
    """The conversion mart exactly as the legacy conversion model computes it, defects included.

    One row per (campaign, customer) with a 'sent' event. The customer's
    ``installments``-instalment fact transactions of any type count when dated from
    the campaign's start 00:00:00 to its end date 00:00:00 inclusive (so nearly
    all of the last day is lost). Spend is multiplied by the pair's number of
    events, and only ``campaign_id`` can convert. Prefer
    :func:`campaign_conversion_corrected` for decisions.

    ``events`` is the event fact; with ``events_are_cleaned`` it may instead be
    the cleaned events (no dimension joins), and the fact's repetition of
    events under a repeated campaign id is reproduced from ``campaigns``.
    ``txns`` needs the fact's transaction columns, not its dimension attributes.
    """
    pairs = _engagement(events, campaigns if events_are_cleaned else None)
    qualifying = txns.filter(F.col("installments") == installments)
    spend = _period_spend(qualifying, campaigns, whole_last_day=False)
    converted = (F.col("campaign_id") == F.lit(campaign_id)) & (F.col("has_purchase") == 1)
    return _finish(pairs, spend, F.col("spend") * F.col("n_events"), F.coalesce(converted, F.lit(False)))


def qualifying_purchases(txns: DataFrame, installments: int = CAMPAIGN_INSTALLMENTS) -> DataFrame:
    """Purchases with the campaign's instalment count and a non-negative amount."""
    return txns.filter((F.col("transaction_type") == "purchase")
                       & (F.col("installments") == installments)
                       & F.col("amount").isNotNull() & (F.col("amount") >= 0))


def dated_events(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Events with a known date no later than ``as_of``."""
    return drop_future_rows(events, "event_date", as_of)


def campaign_transactions(txns: DataFrame, campaigns: DataFrame,
                          installments: int = CAMPAIGN_INSTALLMENTS) -> DataFrame:
    """Each qualifying purchase paired with every campaign whose period (last day
    included) holds it: the transactions the corrected mart counts, before the reach test."""
    return period_join(qualifying_purchases(txns, installments), "transaction_date", campaigns,
                       ["campaign_id"], "start_date", "end_date", whole_last_day=True)


def campaign_conversion_corrected(events: DataFrame, txns: DataFrame, campaigns: DataFrame,
                                  as_of: dt.datetime,
                                  installments: int = CAMPAIGN_INSTALLMENTS) -> DataFrame:
    """The conversion mart under the documented rules.

    Every campaign converts; the whole last day counts (``ts < end + 1 day``);
    only purchases with a non-negative amount qualify; events must be dated by
    ``as_of``; spend is counted once. A purchase before the send still counts,
    and overlapping campaigns each get it.
    """
    pairs = _engagement(dated_events(events, as_of))
    spend = _period_spend(qualifying_purchases(txns, installments), campaigns, whole_last_day=True)
    return _finish(pairs, spend, F.col("spend"), F.coalesce(F.col("n_txn") > 0, F.lit(False)))
