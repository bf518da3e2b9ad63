"""Approximate dashboards, samples, graph groups, models and anomaly flags over the
warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.approximate import approx_distinct, approx_quantiles, heavy_hitters
from campaignlens.operators.graph import bipartite_components
from campaignlens.operators.learning import kmeans_segments, logistic_scores
from campaignlens.operators.sampling import bernoulli_sample, uniform_from_key
from campaignlens.settings import MAIN_CAMPAIGN
from campaignlens.sources.tables import fresh_path, materialize_table


def approx_daily_reach(stg_events: DataFrame) -> DataFrame:
    """Estimated distinct customers sent each campaign per day (exact for small groups)."""
    sends = stg_events.filter((F.col("event_type") == "sent") & F.col("event_date").isNotNull())
    return sends.groupBy("campaign_id", F.to_date("event_date").alias("day")).agg(
        approx_distinct("customer_id").alias("est_customers"))


def approx_ticket_quantiles(txns: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile purchase amount per merchant category."""
    p = txns.filter((F.col("transaction_type") == "purchase") & F.col("amount").isNotNull())
    return approx_quantiles(p, ["merchant_category"], "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_heavy_merchants(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants carrying at least ``min_share`` of the transactions, with estimated shares."""
    return heavy_hitters(txns, "merchant_id", min_share)


def shared_card_groups(stg_txns: DataFrame, stg_cards: DataFrame) -> DataFrame:
    """Customers linked through cards they use or own, in groups of two or more.

    group_id is the smallest customer id of the group.
    """
    edges = (stg_txns.select("customer_id", "card_id")
             .unionByName(stg_cards.select("customer_id", "card_id")))
    labels = bipartite_components(edges, "customer_id", "card_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component").filter(F.col("group_size") >= 2)
            .select("customer_id", F.col("component").alias("group_id"), "group_size"))


SAMPLE_COLUMNS = ["transaction_id", "customer_id", "merchant_id", "transaction_date", "amount",
                  "installments", "transaction_type", "merchant_category"]


def stratified_transaction_sample(txns: DataFrame, fraction: float = 0.01, seed: int = 20260701) -> DataFrame:
    """A reproducible ``fraction`` sample of fact transactions, drawn at the same rate in
    every merchant category (row-wise Bernoulli sampling keyed on the transaction id)."""
    return bernoulli_sample(txns, "transaction_id", fraction, seed).select(*SAMPLE_COLUMNS)


def customer_segments(profile: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster purchasing customers on recency, frequency and spend (k-means on
    standardised log features); segment 0 spends least."""
    feats = profile.select(
        "customer_id", "recency_days", "purchases", "total_amount",
        F.log1p(F.col("total_amount").cast("double")).alias("f_spend"),
        F.log1p(F.col("purchases").cast("double")).alias("f_frequency"),
        F.col("recency_days").cast("double").alias("f_recency"))
    feats = materialize_table(feats, fresh_path(feats.sparkSession, "segments"))
    seg = kmeans_segments(feats, ["f_spend", "f_frequency", "f_recency"], k, seed)
    return seg.select("customer_id", "recency_days", "purchases", "total_amount", "segment")


def propensity_features(txns: DataFrame, customers: DataFrame, history: DataFrame, campaigns: DataFrame,
                        campaign_id: str, lookback_days: int = 90) -> DataFrame:
    """Per customer, behaviour in the ``lookback_days`` before the campaign starts:
    purchases, spend, instalment purchases, distinct merchants, days since the last
    purchase, age, and the risk segment that ``history`` (type 2) gives for that start."""
    start = (campaigns.filter(F.col("campaign_id") == F.lit(campaign_id))
             .groupBy().agg(F.min("start_date").alias("s")))
    start_day = start.select("s").scalar()
    lo = F.date_sub(start_day, lookback_days).cast("timestamp_ntz")
    hi = start_day.cast("timestamp_ntz")
    pre = txns.filter((F.col("transaction_type") == "purchase") & F.col("amount").isNotNull()
                      & (F.col("transaction_date") >= lo) & (F.col("transaction_date") < hi))
    behaviour = pre.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("f_purchases"),
        F.log1p(F.sum(F.greatest(F.col("amount").cast("double"), F.lit(0.0)))).alias("f_log_spend"),
        F.count_if(F.col("installments") > 1).cast("double").alias("f_instalment_purchases"),
        F.count_if(F.col("installments") == 3).cast("double").alias("f_three_instalment_purchases"),
        F.count_distinct("merchant_id").cast("double").alias("f_merchants"),
        F.max("transaction_date").alias("_last"))
    segments = history.filter((F.col("valid_from") <= hi) & (F.col("valid_to").isNull() | (F.col("valid_to") > hi)))
    out = (customers.select("customer_id", "birth_date").join(behaviour, "customer_id", "left")
           .join(segments.select("customer_id", "risk_segment"), "customer_id", "left"))
    days_since = F.datediff(start_day, F.to_date("_last")).cast("double")
    age = (F.datediff(start_day, F.col("birth_date")).cast("double") / 365.25)
    feats = out.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
          ("f_purchases", "f_log_spend", "f_instalment_purchases", "f_three_instalment_purchases", "f_merchants")],
        F.coalesce(days_since, F.lit(float(lookback_days))).alias("f_days_since_purchase"),
        F.coalesce(age, F.lit(40.0)).alias("f_age"),
        *[F.coalesce((F.col("risk_segment") == s).cast("double"), F.lit(0.0)).alias(f"f_risk_{s}")
          for s in ("low", "medium", "high", "very_high")])
    return feats


PROPENSITY_FEATURES = ["f_purchases", "f_log_spend", "f_instalment_purchases", "f_three_instalment_purchases",
                       "f_merchants", "f_days_since_purchase", "f_age", "f_risk_low", "f_risk_medium",
                       "f_risk_high", "f_risk_very_high"]


def conversion_propensity(corrected: DataFrame, txns: DataFrame, customers: DataFrame, history: DataFrame,
                          campaigns: DataFrame, campaign_id: str = MAIN_CAMPAIGN, holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """Score every customer the campaign addressed for likelihood to convert.

    A logistic regression is trained on the converted flags of the campaign's
    addressed customers, using only their behaviour before the campaign began;
    a hash-chosen ``holdout`` share of customers is kept out of training so
    the score can be evaluated on customers the model never saw.
    """
    cohort = corrected.filter(F.col("campaign_id") == F.lit(campaign_id)).select(
        "campaign_id", "customer_id", F.col("is_converted").cast("double").alias("label"))
    feats = propensity_features(txns, customers, history, campaigns, campaign_id)
    data = cohort.join(feats, "customer_id", "left").na.fill(0.0, PROPENSITY_FEATURES)
    data = data.withColumn("sample", F.when(uniform_from_key("customer_id", seed) < holdout, "holdout")
                           .otherwise("train"))
    # Scaling, fitting and scoring each read the rows again.
    data = materialize_table(data, fresh_path(data.sparkSession, "propensity"))
    scored = logistic_scores(data.filter(F.col("sample") == "train"), data, PROPENSITY_FEATURES, "label")
    return scored.select("campaign_id", "customer_id", F.col("propensity").cast("double").alias("propensity"),
                         F.col("label").cast("int").alias("is_converted"), "sample")


def transaction_anomaly_flags(txns: DataFrame, z_limit: float = 4.0, min_history: int = 5,
                              min_merchant_rows: int = 20) -> DataFrame:
    """Fact transactions unusual for their customer or merchant.

    Flags: ``amount_vs_customer`` and ``amount_vs_merchant`` when the amount is
    more than ``z_limit`` standard deviations from the mean of that customer's or
    merchant's other amounts (at least ``min_history`` or ``min_merchant_rows``); ``instalment_jump`` when a customer whose other payments average at
    most 1.5 instalments pays in 6 or more; ``negative_amount``. Statistics are
    plain grouped aggregates (mergeable, so hot merchants and heavy card users are
    combined inside each task).
    """
    t = txns.select("transaction_id", "customer_id", "merchant_id", "transaction_date", "amount",
                    "installments", F.col("amount").cast("double").alias("_a"))
    cust = t.groupBy("customer_id").agg(
        F.count("_a").alias("_cn"), F.sum("_a").alias("_cs"), F.sum(F.col("_a") * F.col("_a")).alias("_cq"),
        F.sum("installments").alias("_csum"), F.count("installments").alias("_ccnt"))
    merch = t.groupBy("merchant_id").agg(
        F.count("_a").alias("_mn"), F.sum("_a").alias("_ms"), F.sum(F.col("_a") * F.col("_a")).alias("_mq"))
    j = t.join(cust, "customer_id", "left").join(merch, "merchant_id", "left")

    def against_others(count: str, total: str, squares: str, least: int) -> Column:
        others = F.col(count) - 1
        mean = (F.col(total) - F.col("_a")) / others
        variance = (F.col(squares) - F.col("_a") * F.col("_a") - others * mean * mean) / (others - 1)
        # Equal amounts leave a rounding error instead of 0.
        spread = F.when(variance > 1e-9 * mean * mean, F.sqrt(variance))
        return F.when((others >= least) & F.col("_a").isNotNull(), (F.col("_a") - mean) / spread)

    zc = against_others("_cn", "_cs", "_cq", min_history)
    zm = against_others("_mn", "_ms", "_mq", min_merchant_rows)
    flags = F.array_compact(F.array(
        F.when(F.abs(zc) > z_limit, F.lit("amount_vs_customer")),
        F.when(F.abs(zm) > z_limit, F.lit("amount_vs_merchant")),
        F.when((F.col("_ccnt") > min_history) & (F.col("installments") >= 6)
               & ((F.col("_csum") - F.col("installments")) / (F.col("_ccnt") - 1) <= 1.5),
               F.lit("instalment_jump")),
        F.when(F.col("_a") < 0, F.lit("negative_amount"))))
    out = j.select("transaction_id", "customer_id", "merchant_id", "transaction_date", "amount", "installments",
                   flags.alias("flags"), zc.alias("amount_z_customer"), zm.alias("amount_z_merchant"))
    return out.filter(F.size("flags") > 0)
