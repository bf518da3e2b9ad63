"""Business reports over the dimensions, facts and conversion marts.

Each report is one declarative plan. Grouped counts use partial aggregation,
so hot keys (a marketplace merchant, a heavy card user) are combined inside
each task before rows are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.arithmetic import hours_between, percentage
from campaignlens.functions.parsing import parse_decimal
from campaignlens.operators.aggregates import conditional_distinct_count, spend_summary, top_k
from campaignlens.operators.cleaning import filter_period, filter_transactions
from campaignlens.operators.joins import period_join
from campaignlens.plans.marts import dated_events, qualifying_purchases
from campaignlens.settings import CAMPAIGN_INSTALLMENTS, MAIN_CAMPAIGN


def _distinct_if(flag: str) -> Column:
    return conditional_distinct_count(F.col("customer_id"), F.col(flag) == 1)


def _campaign_rows(mart: DataFrame, campaign_id: str) -> DataFrame:
    return mart.filter(F.col("campaign_id") == F.lit(campaign_id))


def impacted_clients(mart: DataFrame, campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Distinct customers the campaign reached."""
    return _campaign_rows(mart, campaign_id).groupBy().agg(_distinct_if("is_impacted").alias("impacted_clients"))


def interacted_clients(mart: DataFrame, campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Distinct reached customers who opened or clicked."""
    return _campaign_rows(mart, campaign_id).groupBy().agg(
        _distinct_if("is_interacted").alias("interacted_clients"))


def converted_clients(mart: DataFrame, campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Distinct converted customers."""
    return _campaign_rows(mart, campaign_id).groupBy().agg(
        _distinct_if("is_converted").alias("converted_clients"))


def conversion_rate(mart: DataFrame, campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """100 * converted / impacted customers, unrounded; null when nobody was reached."""
    counts = _campaign_rows(mart, campaign_id).groupBy().agg(
        _distinct_if("is_impacted").alias("i"), _distinct_if("is_converted").alias("c"))
    return counts.select(percentage(F.col("c"), F.col("i")).alias("conversion_rate"))


def conversion_by_attribute(mart: DataFrame, customers: DataFrame, attribute: str,
                            campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Impacted, converted and rate per customer attribute; customers missing from the
    dimension drop out and a null attribute is its own group. Best rate first."""
    rows = _campaign_rows(mart, campaign_id).join(customers.select("customer_id", attribute),
                                                 "customer_id", "inner")
    # The mart has one row per customer of a campaign, so sums count distinct customers.
    grouped = rows.groupBy(attribute).agg(F.sum("is_impacted").cast("bigint").alias("impacted"),
                                          F.sum("is_converted").cast("bigint").alias("converted"))
    out = grouped.select(attribute, "impacted", "converted",
                         percentage(F.col("converted"), F.col("impacted")).alias("conversion_rate"))
    return out.orderBy(F.col("conversion_rate").desc_nulls_last(), F.col(attribute).asc_nulls_last())


def conversion_by_segment(mart: DataFrame, customers: DataFrame,
                          campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Conversion of the campaign per customer risk segment."""
    return conversion_by_attribute(mart, customers, "risk_segment", campaign_id)


def conversion_by_region(mart: DataFrame, customers: DataFrame,
                         campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Conversion of the campaign per customer region, text as stored."""
    return conversion_by_attribute(mart, customers, "region", campaign_id)


def top_merchants(txns: DataFrame, merchants: DataFrame, start: dt.date, end: dt.date,
                  installments: int = CAMPAIGN_INSTALLMENTS, k: int = 10) -> DataFrame:
    """Merchant names with the most approved ``installments``-instalment spend from
    ``start`` 00:00:00 to ``end`` 00:00:00 inclusive, any type; same names merge."""
    rows = filter_transactions(filter_period(txns, "transaction_date", start, end), status="approved",
                               installments=installments)
    named = rows.join(merchants.select("merchant_id", "merchant_name"), "merchant_id", "inner")
    summary = spend_summary(named, ["merchant_name"])
    return top_k(summary, "total_amount", k, ["merchant_name"])


# --- campaign analysis under the documented rules -----------------------------------

def campaign_funnel(events: DataFrame, corrected: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per campaign with dated events: distinct customers sent, opened, clicked (each on
    its own) and converted under the corrected mart."""
    ev = dated_events(events, as_of)
    counts = ev.groupBy("campaign_id").agg(
        *[F.count_distinct(F.when(F.col("event_type") == t, F.col("customer_id"))).alias(f"{t}_customers")
          for t in ("sent", "opened", "clicked")])
    conv = corrected.groupBy("campaign_id").agg(F.sum("is_converted").cast("bigint").alias("converted_customers"))
    return (counts.join(conv, "campaign_id", "left")
            .select("campaign_id", "sent_customers", "opened_customers", "clicked_customers",
                    F.coalesce("converted_customers", F.lit(0)).cast("bigint").alias("converted_customers")))


def campaign_period_comparison(corrected: DataFrame, txns: DataFrame, campaigns: DataFrame,
                               days: int = 21) -> DataFrame:
    """Reached customers' purchases before, during and after each campaign.

    Periods are [start - days, start), [start, end + 1 day) and [end + 1 day,
    end + 1 + days). The calendar is expanded to one row per (campaign, period,
    day), purchases are hash-joined on their day and then restricted to the
    campaign's cohort on (campaign, customer). Three rows per campaign, always.
    """
    cal = campaigns.filter(F.col("start_date") <= F.col("end_date"))
    labelled = cal.select("campaign_id", F.explode(F.array(
        F.struct(F.lit("pre").alias("period"), F.date_sub("start_date", days).alias("lo"),
                 F.date_sub("start_date", 1).alias("hi")),
        F.struct(F.lit("during").alias("period"), F.col("start_date").alias("lo"), F.col("end_date").alias("hi")),
        F.struct(F.lit("post").alias("period"), F.date_add("end_date", 1).alias("lo"),
                 F.date_add("end_date", days).alias("hi")))).alias("w"))
    windows = labelled.select("campaign_id", "w.period", "w.lo", "w.hi")
    purchases = txns.filter((F.col("transaction_type") == "purchase") & F.col("amount").isNotNull()
                            & (F.col("amount") >= 0)).select("transaction_id", "customer_id", "transaction_date",
                                                             "amount")
    matched = period_join(purchases, "transaction_date", windows, ["campaign_id", "period"], "lo", "hi")
    cohort = corrected.select("campaign_id", "customer_id")
    in_cohort = matched.join(cohort, ["campaign_id", "customer_id"], "left_semi")
    agg = (in_cohort.groupBy("campaign_id", "period")
           .agg(F.count_distinct("customer_id").alias("buyers"), F.count(F.lit(1)).alias("transactions"),
                F.sum("amount").alias("total_amount")))
    grid = campaigns.select("campaign_id").distinct().select(
        "campaign_id", F.explode(F.array(F.lit("pre"), F.lit("during"), F.lit("post"))).alias("period"))
    out = grid.join(agg, ["campaign_id", "period"], "left")
    total = F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(38,3)")
    n = F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint")
    return out.select("campaign_id", "period", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
                      n.alias("transactions"), total.alias("total_amount"),
                      F.when(n > 0, total.cast("double") / n.cast("double")).otherwise(0.0).alias("avg_ticket"))


def spend_by_merchant_category(corrected_transactions: DataFrame, corrected: DataFrame) -> DataFrame:
    """Qualifying spend and buyers per campaign and merchant category: the corrected
    mart's transactions, restricted to reached (campaign, customer) pairs."""
    pairs = corrected.select("campaign_id", "customer_id")
    t = corrected_transactions.join(pairs, ["campaign_id", "customer_id"], "left_semi")
    return (t.groupBy("campaign_id", "merchant_category")
            .agg(F.count_distinct("customer_id").alias("buyers"), F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast("decimal(38,3)").alias("total_amount")))


def transaction_campaign_attribution(txns: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each fact transaction paired with every campaign whose period, last day
    included, holds it; no reach test."""
    pairs = period_join(txns.select("transaction_id", "transaction_date", "installments", "transaction_type"),
                        "transaction_date", campaigns, ["campaign_id"], "start_date", "end_date")
    return pairs.select("transaction_id", "campaign_id", "installments", "transaction_type")


def campaign_lift(corrected: DataFrame, customers: DataFrame, txns: DataFrame, campaigns: DataFrame,
                  installments: int = CAMPAIGN_INSTALLMENTS) -> DataFrame:
    """Per campaign: qualifying-purchase share of reached customers against the same share
    among known customers it never reached.

    Control counts come from totals minus the reached customers, so no
    customer-by-campaign grid is formed: control = known customers - reached known
    customers, control buyers = known period buyers - reached known period buyers.
    """
    cal = campaigns.select("campaign_id", "start_date", "end_date")
    campaign_ids = cal.select("campaign_id").distinct()
    known = customers.select("customer_id")
    n_known = known.select(F.count(F.lit(1))).scalar()
    reached = corrected.select("campaign_id", "customer_id", "is_converted")
    impacted = reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("impacted"),
                                                  F.sum("is_converted").cast("bigint").alias("impacted_buyers"))
    reached_known = (reached.join(known, "customer_id", "left_semi").groupBy("campaign_id")
                     .agg(F.count(F.lit(1)).alias("reached_known")))
    buyers = (period_join(qualifying_purchases(txns, installments).select("customer_id", "transaction_date"),
                          "transaction_date", cal, ["campaign_id"], "start_date", "end_date")
              .select("campaign_id", "customer_id").distinct()
              .join(known, "customer_id", "left_semi"))
    buyers_tagged = buyers.join(reached.select("campaign_id", "customer_id", F.lit(1).alias("_r")),
                                ["campaign_id", "customer_id"], "left")
    buyer_counts = buyers_tagged.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("period_buyers"), F.count("_r").alias("reached_buyers"))
    out = (campaign_ids.join(impacted, "campaign_id", "left")
           .join(reached_known, "campaign_id", "left").join(buyer_counts, "campaign_id", "left")
           .withColumn("n_known", n_known))
    imp = F.coalesce("impacted", F.lit(0)).cast("bigint")
    imp_b = F.coalesce("impacted_buyers", F.lit(0)).cast("bigint")
    control = (F.col("n_known") - F.coalesce("reached_known", F.lit(0))).cast("bigint")
    control_b = (F.coalesce("period_buyers", F.lit(0)) - F.coalesce("reached_buyers", F.lit(0))).cast("bigint")
    lift = F.when((imp > 0) & (control > 0) & (control_b > 0),
                  (imp_b.cast("double") / imp.cast("double"))
                  / (control_b.cast("double") / control.cast("double")))
    return out.select("campaign_id", imp.alias("impacted"), imp_b.alias("impacted_buyers"),
                      control.alias("control"), control_b.alias("control_buyers"), lift.alias("lift"))


def time_to_convert(corrected: DataFrame, events: DataFrame, corrected_transactions: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """Per converted (campaign, customer): first send, first qualifying purchase and the
    hours between them (negative when the purchase came first)."""
    converted = corrected.filter(F.col("is_converted") == 1).select("campaign_id", "customer_id")
    first_sent = (dated_events(events, as_of).filter(F.col("event_type") == "sent")
                  .groupBy("campaign_id", "customer_id").agg(F.min("event_date").alias("first_sent_at")))
    first_buy = (corrected_transactions.groupBy("campaign_id", "customer_id")
                 .agg(F.min("transaction_date").alias("first_purchase_at")))
    out = converted.join(first_sent, ["campaign_id", "customer_id"], "left") \
        .join(first_buy, ["campaign_id", "customer_id"], "left")
    return out.select("campaign_id", "customer_id", "first_sent_at", "first_purchase_at",
                      hours_between(F.col("first_purchase_at"), F.col("first_sent_at")).alias("hours_to_convert"))


def channel_performance(events: DataFrame, corrected: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per campaign and send channel: customers sent through it, and how many of them
    interacted and converted under the corrected mart."""
    sends = (dated_events(events, as_of).filter(F.col("event_type") == "sent")
             .select("campaign_id", "channel", "customer_id").distinct())
    flags = corrected.select("campaign_id", "customer_id", "is_interacted", "is_converted")
    joined = sends.join(flags, ["campaign_id", "customer_id"], "left")
    return joined.groupBy("campaign_id", "channel").agg(
        F.count(F.lit(1)).alias("sent_customers"),
        F.count(F.when(F.col("is_interacted") == 1, 1)).alias("interacted"),
        F.count(F.when(F.col("is_converted") == 1, 1)).alias("converted"))


def campaign_overlap(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """For each pair of campaigns, the number of customers both reached.

    Customers are first reduced to their set of reached campaigns (bounded by
    the calendar) and counted per distinct set; campaign pairs are then expanded
    from the distinct sets only, weighted by how many customers share each set.
    No customer-level self-join or per-customer pair list is formed.
    """
    reach = (dated_events(events, as_of).filter(F.col("event_type") == "sent")
             .select("customer_id", "campaign_id").distinct())
    sets = reach.groupBy("customer_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))
    weighted = sets.groupBy("campaigns").agg(F.count(F.lit(1)).alias("customers")) \
        .filter(F.size("campaigns") >= 2)
    first = weighted.select("campaigns", "customers", F.posexplode("campaigns").alias("i", "campaign_a"))
    pairs = first.select("customers", "campaign_a", "i",
                         F.posexplode("campaigns").alias("j", "campaign_b")).filter(F.col("i") < F.col("j"))
    return pairs.groupBy("campaign_a", "campaign_b").agg(
        F.sum("customers").cast("bigint").alias("shared_customers"))


def daily_campaign_activity(stg_events: DataFrame) -> DataFrame:
    """Per campaign, day and event type: events and distinct customers; undated events left out."""
    dated = stg_events.filter(F.col("event_date").isNotNull())
    return (dated.groupBy("campaign_id", F.to_date("event_date").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers")))


def campaign_spend_share(corrected: DataFrame, txns: DataFrame, campaigns: DataFrame,
                         installments: int = CAMPAIGN_INSTALLMENTS) -> DataFrame:
    """Share of each campaign period's qualifying spend that came from reached customers."""
    cal = campaigns.select("campaign_id", "start_date", "end_date")
    period = (period_join(qualifying_purchases(txns, installments).select("transaction_date", "amount"),
                          "transaction_date", cal, ["campaign_id"], "start_date", "end_date")
              .groupBy("campaign_id").agg(F.sum("amount").alias("period_amount")))
    reached = corrected.groupBy("campaign_id").agg(F.sum("total_3csi_amount").alias("impacted_amount"))
    out = (cal.select("campaign_id").distinct().join(period, "campaign_id", "left")
           .join(reached, "campaign_id", "left"))
    p = F.coalesce("period_amount", F.lit(0)).cast("decimal(38,3)")
    r = F.coalesce("impacted_amount", F.lit(0)).cast("decimal(38,3)")
    return out.select("campaign_id", p.alias("period_amount"), r.alias("impacted_amount"),
                      F.when(p != 0, r.cast("double") / p.cast("double")).alias("share"))


def conversion_by_age_band(corrected: DataFrame, customers: DataFrame, as_of: dt.datetime,
                           campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Conversion of the campaign per customer age band (whole years at the run date)."""
    rows = _campaign_rows(corrected, campaign_id).join(customers.select("customer_id", "birth_date"),
                                                       "customer_id", "inner")
    run_date = F.lit(as_of.date() if isinstance(as_of, dt.datetime) else as_of)
    age = (F.year(run_date) - F.year("birth_date")
           - F.when((F.month(run_date) < F.month("birth_date"))
                    | ((F.month(run_date) == F.month("birth_date"))
                       & (F.dayofmonth(run_date) < F.dayofmonth("birth_date"))), 1).otherwise(0))
    band = (F.when(age < 18, "under_18").when(age < 25, "18-24").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65+"))
    grouped = rows.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("impacted"), F.sum("is_converted").cast("bigint").alias("converted"))
    return grouped.select("age_band", "impacted", "converted",
                          percentage(F.col("converted"), F.col("impacted")).alias("conversion_rate"))


def conversion_by_segment_at_send(corrected: DataFrame, events: DataFrame, history: DataFrame,
                                  as_of: dt.datetime, campaign_id: str = MAIN_CAMPAIGN) -> DataFrame:
    """Conversion per risk segment as it stood at each customer's first send, from the
    customer's type 2 history (interval join on customer, then a validity test)."""
    rows = _campaign_rows(corrected, campaign_id).select("campaign_id", "customer_id", "is_converted")
    first = (dated_events(events, as_of).filter((F.col("event_type") == "sent")
                                                & (F.col("campaign_id") == F.lit(campaign_id)))
             .groupBy("campaign_id", "customer_id").agg(F.min("event_date").alias("t")))
    at = rows.join(first, ["campaign_id", "customer_id"], "left")
    h = history.select(F.col("customer_id").alias("_hc"), "valid_from", "valid_to", "risk_segment")
    cover = ((at["customer_id"] == h["_hc"]) & (h["valid_from"] <= at["t"])
             & (h["valid_to"].isNull() | (at["t"] < h["valid_to"])))
    seg = at.join(h, cover, "left")
    grouped = seg.groupBy("risk_segment").agg(F.count(F.lit(1)).alias("impacted"),
                                              F.sum("is_converted").cast("bigint").alias("converted"))
    return grouped.select("risk_segment", "impacted", "converted",
                          percentage(F.col("converted"), F.col("impacted")).alias("conversion_rate"))


# --- spend and customer reports -------------------------------------------------------

def purchases(txns: DataFrame) -> DataFrame:
    """Fact purchases with a non-negative amount."""
    return txns.filter((F.col("transaction_type") == "purchase") & F.col("amount").isNotNull()
                       & (F.col("amount") >= 0))


def customer_spend_profile(txns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and spend per purchasing customer."""
    p = purchases(txns).filter(F.col("customer_id").isNotNull())
    run_date = F.lit(as_of.date() if isinstance(as_of, dt.datetime) else as_of)
    agg = p.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase_at"), F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").cast("decimal(38,3)").alias("total_amount"),
        F.count_distinct("merchant_id").alias("distinct_merchants"))
    return agg.select("customer_id", "last_purchase_at",
                      F.datediff(run_date, F.to_date("last_purchase_at")).cast("int").alias("recency_days"),
                      "purchases", "total_amount", "distinct_merchants")


def top_customers_by_spend(profile: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest purchase spend, ranked 1..k (ties by id)."""
    best = top_k(profile.select("customer_id", "total_amount", "purchases"), "total_amount", k, ["customer_id"])
    w = Window.orderBy(F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
    # ``best`` holds at most k rows, so this global window runs over k rows only.
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                       "total_amount", "purchases")


def monthly_spend_by_category(txns: DataFrame) -> DataFrame:
    """Purchase spend, count and buyers per calendar month and merchant category."""
    p = txns.filter((F.col("transaction_type") == "purchase") & F.col("amount").isNotNull())
    return p.groupBy(F.trunc("transaction_date", "month").alias("month"), "merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(38,3)").alias("total_amount"),
        F.count_distinct("customer_id").alias("buyers"))


def installment_mix(txns: DataFrame) -> DataFrame:
    """Purchase spend per instalment count and its share of all purchase spend."""
    p = txns.filter((F.col("transaction_type") == "purchase") & F.col("amount").isNotNull())
    g = p.groupBy("installments").agg(F.count(F.lit(1)).alias("transactions"),
                                      F.sum("amount").cast("decimal(38,3)").alias("total_amount"))
    # The grouped result has one row per distinct instalment count, so the
    # grand-total window works on a handful of rows.
    grand = F.sum("total_amount").over(Window.partitionBy())
    return g.select("installments", "transactions", "total_amount",
                    F.when(grand != 0, F.col("total_amount").cast("double") / grand.cast("double")).alias("share"))


def merchant_region_flow(txns: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Purchase spend from customers of each region at merchants of each region."""
    p = txns.filter((F.col("transaction_type") == "purchase") & F.col("amount").isNotNull())
    c = customers.select("customer_id", F.col("region").alias("customer_region"))
    m = merchants.select("merchant_id", F.col("region").alias("merchant_region"))
    j = p.join(m, "merchant_id", "inner").join(c, "customer_id", "inner")
    return j.groupBy("customer_region", "merchant_region").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(38,3)").alias("total_amount"))


def currency_profile(txns: DataFrame) -> DataFrame:
    """Fact transactions per currency text as stored; only exactly 'CLP' is expected."""
    return txns.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(38,3)").alias("total_amount")
    ).withColumn("is_expected", F.coalesce(F.col("currency") == "CLP", F.lit(False)))


def merchant_daily_spend(txns: DataFrame) -> DataFrame:
    """Daily purchase count and spend per merchant."""
    p = txns.filter((F.col("transaction_type") == "purchase") & F.col("merchant_id").isNotNull())
    return p.groupBy("merchant_id", F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(38,3)").alias("total_amount"))


def weekly_active_buyers(txns: DataFrame) -> DataFrame:
    """Distinct buyers, purchases and first-time buyers per Monday-started week."""
    p = txns.filter((F.col("transaction_type") == "purchase") & F.col("customer_id").isNotNull())
    week = F.date_trunc("week", F.to_date("transaction_date").cast("timestamp_ntz")).cast("date")
    weekly = p.groupBy(week.alias("week_start")).agg(F.count_distinct("customer_id").alias("buyers"),
                                                     F.count(F.lit(1)).alias("transactions"))
    first = (p.groupBy("customer_id").agg(F.min("transaction_date").alias("first_at"))
             .groupBy(F.date_trunc("week", F.to_date("first_at").cast("timestamp_ntz")).cast("date").alias("week_start"))
             .agg(F.count(F.lit(1)).alias("new_buyers")))
    return weekly.join(first, "week_start", "left").select(
        "week_start", "buyers", "transactions", F.coalesce("new_buyers", F.lit(0)).cast("bigint").alias("new_buyers"))


def status_mix_by_category(stg_txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions and typed amounts per merchant category, status and type, all statuses."""
    m = merchants.select("merchant_id", "merchant_category")
    t = stg_txns.select("merchant_id", "transaction_status", "transaction_type",
                        parse_decimal("amount").alias("amount")).join(m, "merchant_id", "left")
    return t.groupBy("merchant_category", "transaction_status", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(38,3)").alias("total_amount"))


def customer_products(customers: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Per customer: accounts and cards held, and how many of each are active."""
    a = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"),
                                            F.count(F.when(F.col("status") == "active", 1)).alias("active_accounts"))
    c = cards.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cards"),
                                         F.count(F.when(F.col("status") == "active", 1)).alias("active_cards"))
    out = customers.select("customer_id").join(a, "customer_id", "left").join(c, "customer_id", "left")
    return out.select("customer_id", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x)
                                       for x in ("accounts", "active_accounts", "cards", "active_cards")])


def customer_360(customers: DataFrame, products: DataFrame, profile: DataFrame,
                 corrected: DataFrame) -> DataFrame:
    """One wide row per customer: profile, products, purchase spend and campaign reach."""
    reach = corrected.groupBy("customer_id").agg(
        F.count_distinct("campaign_id").alias("campaigns_impacted"),
        F.count_distinct(F.when(F.col("is_converted") == 1, F.col("campaign_id"))).alias("campaigns_converted"))
    out = (customers.select("customer_id", "risk_segment", "region")
           .join(products.select("customer_id", "accounts", "cards"), "customer_id", "left")
           .join(profile.select("customer_id", "purchases", "total_amount"), "customer_id", "left")
           .join(reach, "customer_id", "left"))
    return out.select("customer_id", "risk_segment", "region", _zero("accounts"), _zero("cards"),
                      _zero("purchases"), _zero("total_amount", "decimal(38,3)"),
                      _zero("campaigns_impacted"), _zero("campaigns_converted"))


def _zero(name: str, dtype: str = "bigint") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)


def orphan_cards(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cards whose account is missing or belongs to another customer."""
    acc = accounts.select(F.col("account_id").alias("_acc"), F.col("customer_id").alias("_owner"))
    j = cards.join(acc, cards["account_id"] == acc["_acc"], "left")
    problem = F.when(F.col("_acc").isNull(), "missing_account") \
        .when(F.col("_owner") != F.col("customer_id"), "owner_mismatch")
    return (j.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("card_id", "account_id", "customer_id", "problem"))


def orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts whose customer is missing from the customer dimension."""
    keys = customers.select(F.col("customer_id").alias("_c"))
    return (accounts.join(keys, accounts["customer_id"] == keys["_c"], "left_anti")
            .select("account_id", "customer_id", "status"))


def card_usage_anomalies(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Approved transactions on a card owned by another customer or not yet created."""
    c = cards.select("card_id", F.col("customer_id").alias("card_customer_id"),
                     F.col("created_at").alias("card_created_at"))
    j = txns.join(c, "card_id", "inner")
    issue = (F.when(F.col("card_customer_id") != F.col("customer_id"), "owner_mismatch")
             .when(F.col("card_created_at").isNotNull() & (F.col("transaction_date") < F.col("card_created_at")),
                   "before_card_created"))
    return (j.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("transaction_id", "card_id", "customer_id", "card_customer_id", "transaction_date",
                    "card_created_at", "issue"))


def campaign_summary(corrected: DataFrame) -> DataFrame:
    """One row per campaign from the corrected mart: customers reached, interacting and
    converted, conversion rate, qualifying spend and mean ticket, for a campaign dashboard."""
    g = corrected.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("impacted"), F.sum("is_interacted").cast("bigint").alias("interacted"),
        F.sum("is_converted").cast("bigint").alias("converted"),
        F.sum("total_3csi_amount").cast("decimal(38,3)").alias("total_amount"),
        F.sum("total_3csi_transactions").cast("bigint").alias("transactions"))
    return g.select("campaign_id", "impacted", "interacted", "converted",
                    percentage(F.col("converted"), F.col("impacted")).alias("conversion_rate"),
                    "total_amount", "transactions",
                    F.when(F.col("transactions") > 0, F.col("total_amount").cast("double")
                           / F.col("transactions").cast("double")).otherwise(0.0).alias("avg_ticket"))


def conversion_by_campaign_segment(corrected: DataFrame, customers: DataFrame) -> DataFrame:
    """Reached and converted customers and the conversion rate per campaign and customer
    risk segment (corrected mart; customers missing from the dimension form a null segment)."""
    rows = corrected.join(customers.select("customer_id", "risk_segment"), "customer_id", "left")
    g = rows.groupBy("campaign_id", "risk_segment").agg(
        F.count(F.lit(1)).alias("impacted"), F.sum("is_converted").cast("bigint").alias("converted"))
    return g.select("campaign_id", "risk_segment", "impacted", "converted",
                    percentage(F.col("converted"), F.col("impacted")).alias("conversion_rate"))
