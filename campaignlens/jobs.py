"""Ready-to-run jobs: each takes a Spark session and the folder holding the raw
extracts (``<table>.parquet`` or ``<table>.csv``) and returns its result as a DataFrame.

The extracts describe activity up to mid-2026, so jobs run as of
``RUN_AS_OF`` (2026-07-01 00:00:00), fixed once for every model of a job.
Jobs that store tables write them to a fresh folder under the session's shared
work folder (``spark.checkpoint.dir``) and return the stored copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campaignlens.operators.joins import keep_referenced
from campaignlens.plans import (
    analytics,
    contacts,
    history,
    journeys,
    loading,
    marts,
    merchants,
    outcomes,
    progress,
    quality,
    reach,
    reports,
    staging,
)
from campaignlens.plans.warehouse import (
    Warehouse,
    build_warehouse as _build_warehouse,
    campaign_customer_report as _campaign_customer_report,
    export_tables,
    store_final_tables,
    write_quality_report,
)
from campaignlens.settings import MAIN_CAMPAIGN, RAW_TABLES
from campaignlens.sources.raw import load_raw_sources, read_extract, source_row_counts
from campaignlens.sources.tables import fresh_path, materialize_table, write_partitioned

RUN_AS_OF = dt.datetime(2026, 7, 1)
LAST_DAY = dt.date(2026, 6, 30)
OFFERS_AS_OF = dt.datetime(2026, 6, 1)
MAIN_PERIOD = (dt.date(2026, 5, 5), dt.date(2026, 5, 25))


def _wh(spark: SparkSession, source_dir: str, *tables: str) -> Warehouse:
    return Warehouse.from_directory(spark, source_dir, RUN_AS_OF, tables=tables or RAW_TABLES)


# --- sources ------------------------------------------------------------------------

def read_raw_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer extract as text with null tokens nulled."""
    return read_extract(spark, source_dir, "raw_customers")


def load_raw_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw extract found (missing ones skipped with a warning)."""
    return source_row_counts(spark, load_raw_sources(spark, source_dir, RAW_TABLES))


# --- staging ------------------------------------------------------------------------

def stg_customers(spark, source_dir):
    """Cleaned customers: latest version per id, kept when the birth date is real and past."""
    return _wh(spark, source_dir, "raw_customers").stg_customers


def stg_accounts(spark, source_dir):
    """Cleaned accounts: latest version per id, kept when its status is known."""
    return _wh(spark, source_dir, "raw_accounts").stg_accounts


def stg_cards(spark, source_dir):
    """Cleaned cards: latest version per id, kept when its status is known."""
    return _wh(spark, source_dir, "raw_cards").stg_cards


def stg_transactions(spark, source_dir):
    """Cleaned transactions: test and placeholder rows dropped, latest version kept if valid."""
    return _wh(spark, source_dir, "raw_transactions").stg_transactions


def stg_merchants(spark, source_dir):
    """Cleaned merchant master: one row per id, the greatest name."""
    return _wh(spark, source_dir, "raw_merchants").stg_merchants


def stg_campaigns(spark, source_dir):
    """Cleaned campaign calendar: real ids with ordered dates."""
    return _wh(spark, source_dir, "raw_campaigns").stg_campaigns


def stg_campaign_events(spark, source_dir):
    """Cleaned campaign events: latest version per id, sent, opened or clicked."""
    return _wh(spark, source_dir, "raw_campaign_events").stg_campaign_events


def transaction_rejects(spark, source_dir):
    """Quarantine of raw transactions cleaning drops, stored beside the cleaned table."""
    wh = _wh(spark, source_dir, "raw_transactions")
    root = fresh_path(spark, "transactions")
    materialize_table(wh.stg_transactions, f"{root}/stg_transactions")
    return materialize_table(staging.transaction_rejects(wh.raw("raw_transactions"), RUN_AS_OF),
                             f"{root}/transaction_rejects")


def event_rejects(spark, source_dir):
    """Quarantine of raw campaign events cleaning drops, stored beside the cleaned table."""
    wh = _wh(spark, source_dir, "raw_campaign_events")
    root = fresh_path(spark, "events")
    materialize_table(wh.stg_campaign_events, f"{root}/stg_campaign_events")
    return materialize_table(staging.event_rejects(wh.raw("raw_campaign_events")), f"{root}/event_rejects")


# --- stored dimensions, facts and marts ----------------------------------------------

def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return materialize_table(df, f"{fresh_path(spark, 'tables')}/{name}")


def dim_customer(spark, source_dir):
    """Stored customer dimension, read back."""
    return _stored(spark, "dim_customer", _wh(spark, source_dir, "raw_customers").dim_customer)


def dim_merchant(spark, source_dir):
    """Stored merchant dimension, read back."""
    return _stored(spark, "dim_merchant", _wh(spark, source_dir, "raw_merchants").dim_merchant)


def dim_campaign(spark, source_dir):
    """Stored campaign dimension, read back."""
    return _stored(spark, "dim_campaign", _wh(spark, source_dir, "raw_campaigns").dim_campaign)


_FACT_SOURCES = ("raw_transactions", "raw_customers", "raw_merchants")
_EVENT_SOURCES = ("raw_campaign_events", "raw_customers", "raw_campaigns")
_MART_SOURCES = ("raw_campaign_events", "raw_transactions", "raw_campaigns", "raw_customers", "raw_merchants")


def fact_transaction(spark, source_dir):
    """Stored transaction fact: approved transactions typed, with segment and category."""
    return _stored(spark, "fact_transaction", _wh(spark, source_dir, *_FACT_SOURCES).fact_transaction)


def fact_campaign_event(spark, source_dir):
    """Stored event fact: cleaned events with segment and campaign dates."""
    return _stored(spark, "fact_campaign_event", _wh(spark, source_dir, *_EVENT_SOURCES).fact_campaign_event)


def mart_campaign_conversion(spark, source_dir):
    """Stored legacy conversion mart (defects included), read back."""
    return _stored(spark, "mart_campaign_conversion",
                   _wh(spark, source_dir, *_MART_SOURCES).mart_campaign_conversion)


def campaign_conversion_corrected(spark, source_dir):
    """Stored conversion mart under the documented rules, read back."""
    return _stored(spark, "campaign_conversion_corrected",
                   _wh(spark, source_dir, *_MART_SOURCES).campaign_conversion_corrected)


# --- business questions on the main campaign ------------------------------------------

def impacted_clients(spark, source_dir):
    """Distinct customers the main campaign reached."""
    return reports.impacted_clients(_wh(spark, source_dir, *_MART_SOURCES).mart_campaign_conversion)


def interacted_clients(spark, source_dir):
    """Distinct reached customers of the main campaign who opened or clicked."""
    return reports.interacted_clients(_wh(spark, source_dir, *_MART_SOURCES).mart_campaign_conversion)


def converted_clients(spark, source_dir):
    """Distinct customers the main campaign converted."""
    return reports.converted_clients(_wh(spark, source_dir, *_MART_SOURCES).mart_campaign_conversion)


def conversion_rate(spark, source_dir):
    """Percentage of the main campaign's reached customers who converted."""
    return reports.conversion_rate(_wh(spark, source_dir, *_MART_SOURCES).mart_campaign_conversion)


def conversion_by_segment(spark, source_dir):
    """Main campaign conversion per customer risk segment."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.conversion_by_segment(wh.mart_campaign_conversion, wh.dim_customer)


def conversion_by_region(spark, source_dir):
    """Main campaign conversion per customer region."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.conversion_by_region(wh.mart_campaign_conversion, wh.dim_customer)


def top_merchants(spark, source_dir):
    """Ten merchant names with the most three-instalment spend during the main campaign."""
    wh = _wh(spark, source_dir, *_FACT_SOURCES)
    return reports.top_merchants(wh.transactions, wh.dim_merchant, *MAIN_PERIOD)


# --- quality ------------------------------------------------------------------------

def check_unique_customers(spark, source_dir):
    """Customer ids repeated in the customer dimension."""
    return quality.check_unique_customers(_wh(spark, source_dir, "raw_customers").dim_customer)


def check_null_customers(spark, source_dir):
    """Fact transactions without a customer id."""
    return quality.check_null_customers(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def check_orphan_transactions(spark, source_dir):
    """Fact transactions whose customer is not in the dimension."""
    wh = _wh(spark, source_dir, *_FACT_SOURCES)
    return quality.check_orphan_transactions(wh.transactions, wh.dim_customer)


def check_negative_amounts(spark, source_dir):
    """Fact transactions with a negative amount."""
    return quality.check_negative_amounts(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def check_future_transactions(spark, source_dir):
    """Fact transactions dated after the run time."""
    return quality.check_future_transactions(_wh(spark, source_dir, *_FACT_SOURCES).transactions, RUN_AS_OF)


def check_duplicate_events(spark, source_dir):
    """Event ids repeated in the event fact."""
    return quality.check_duplicate_events(_wh(spark, source_dir, *_EVENT_SOURCES).fact_campaign_event)


def check_unknown_statuses(spark, source_dir):
    """Transaction statuses in the fact outside the known four."""
    return quality.check_unknown_statuses(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


_REPORT_SOURCES = ("raw_transactions", "raw_campaign_events", "raw_customers", "raw_merchants", "raw_campaigns")


def quality_report(spark, source_dir):
    """The seven checks, also written as a 'label: value' text report."""
    report = _stored(spark, "quality_report", _wh(spark, source_dir, *_REPORT_SOURCES).quality_report)
    write_quality_report(report, fresh_path(spark, "quality_report_text"))
    return report


def quality_alerts(spark, source_dir):
    """Quality checks whose violations exceed their threshold."""
    return quality.quality_alerts(_wh(spark, source_dir, *_REPORT_SOURCES).quality_report)


def raw_key_profile(spark, source_dir):
    """Rows, missing, distinct and repeated keys and exact repeats per raw extract."""
    return quality.raw_key_profile(load_raw_sources(spark, source_dir))


def cast_failures(spark, source_dir):
    """Raw values that fail to parse as dates, timestamps or numbers, per column."""
    return quality.cast_failures(load_raw_sources(spark, source_dir))


def audit_raw_defects(spark, source_dir):
    """Rows affected by each planted defect kind in the raw extracts, plus failed casts."""
    return quality.audit_raw_defects(load_raw_sources(spark, source_dir), RUN_AS_OF)


def enforce_references(spark, source_dir):
    """Fact transactions whose customer, card and merchant all exist in the cleaned tables."""
    wh = _wh(spark, source_dir, "raw_transactions", "raw_customers", "raw_cards", "raw_merchants")
    fact = keep_referenced(wh.fact_transaction, wh.dim_customer, "customer_id")
    fact = keep_referenced(fact, wh.stg_cards, "card_id")
    return keep_referenced(fact, wh.dim_merchant, "merchant_id")


# --- campaign analysis ----------------------------------------------------------------

def campaign_funnel(spark, source_dir):
    """Per campaign, customers sent, opened, clicked and converted."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.campaign_funnel(wh.stg_campaign_events, wh.campaign_conversion_corrected, RUN_AS_OF)


def campaign_period_comparison(spark, source_dir):
    """Reached customers' purchases before, during and after each campaign."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.campaign_period_comparison(wh.campaign_conversion_corrected, wh.transactions,
                                              wh.dim_campaign)


def spend_by_merchant_category(spark, source_dir):
    """Qualifying campaign spend and buyers per campaign and merchant category."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.spend_by_merchant_category(
        marts.campaign_transactions(wh.transactions, wh.dim_campaign), wh.campaign_conversion_corrected)


def transaction_campaign_attribution(spark, source_dir):
    """Each approved transaction paired with every campaign whose period holds it."""
    wh = _wh(spark, source_dir, "raw_transactions", "raw_campaigns", "raw_customers", "raw_merchants")
    return reports.transaction_campaign_attribution(wh.transactions, wh.dim_campaign)


def campaign_lift(spark, source_dir):
    """Purchase rate of reached customers against customers never reached, per campaign."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.campaign_lift(wh.campaign_conversion_corrected, wh.dim_customer, wh.transactions,
                                 wh.dim_campaign)


def time_to_convert(spark, source_dir):
    """Hours from first send to first qualifying purchase per converted customer."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.time_to_convert(wh.campaign_conversion_corrected, wh.stg_campaign_events,
                                   wh.corrected_transactions, RUN_AS_OF)


def channel_performance(spark, source_dir):
    """Per campaign and send channel, customers sent, interacting and converting."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.channel_performance(wh.stg_campaign_events, wh.campaign_conversion_corrected, RUN_AS_OF)


def campaign_overlap(spark, source_dir):
    """Customers reached by both campaigns of each pair."""
    return reports.campaign_overlap(_wh(spark, source_dir, *_EVENT_SOURCES).stg_campaign_events, RUN_AS_OF)


def daily_campaign_activity(spark, source_dir):
    """Events and distinct customers per campaign, day and event type."""
    return reports.daily_campaign_activity(_wh(spark, source_dir, "raw_campaign_events").stg_campaign_events)


def campaign_spend_share(spark, source_dir):
    """Share of each campaign period's qualifying spend that came from reached customers."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.campaign_spend_share(wh.campaign_conversion_corrected, wh.transactions, wh.dim_campaign)


def conversion_by_age_band(spark, source_dir):
    """Main campaign conversion per customer age band."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.conversion_by_age_band(wh.campaign_conversion_corrected, wh.dim_customer, RUN_AS_OF)


def conversion_by_segment_at_send(spark, source_dir):
    """Main campaign conversion per risk segment as it stood at the first send."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.conversion_by_segment_at_send(wh.campaign_conversion_corrected, wh.stg_campaign_events,
                                                 wh.customer_history, RUN_AS_OF)


# --- customers and spend --------------------------------------------------------------

def customer_products(spark, source_dir):
    """Accounts and cards held per customer, and how many are active."""
    return _wh(spark, source_dir, "raw_customers", "raw_accounts", "raw_cards").customer_products


def orphan_cards(spark, source_dir):
    """Cards whose account is missing or belongs to another customer."""
    wh = _wh(spark, source_dir, "raw_cards", "raw_accounts")
    return reports.orphan_cards(wh.stg_cards, wh.stg_accounts)


def orphan_accounts(spark, source_dir):
    """Accounts whose customer is missing from the customer dimension."""
    wh = _wh(spark, source_dir, "raw_accounts", "raw_customers")
    return reports.orphan_accounts(wh.stg_accounts, wh.dim_customer)


def customer_spend_profile(spark, source_dir):
    """Recency, frequency and spend per purchasing customer."""
    return _wh(spark, source_dir, *_FACT_SOURCES).customer_spend_profile


def top_customers_by_spend(spark, source_dir):
    """The hundred customers with the largest purchase spend."""
    return reports.top_customers_by_spend(_wh(spark, source_dir, *_FACT_SOURCES).customer_spend_profile)


def monthly_spend_by_category(spark, source_dir):
    """Purchase spend, count and buyers per month and merchant category."""
    return reports.monthly_spend_by_category(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def installment_mix(spark, source_dir):
    """Purchase spend per instalment count and its share."""
    return reports.installment_mix(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def merchant_region_flow(spark, source_dir):
    """Purchase spend from customers of each region at merchants of each region."""
    wh = _wh(spark, source_dir, *_FACT_SOURCES)
    return reports.merchant_region_flow(wh.transactions, wh.dim_customer, wh.dim_merchant)


def currency_profile(spark, source_dir):
    """Fact transactions and spend per currency text."""
    return reports.currency_profile(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def merchant_daily_spend(spark, source_dir):
    """Daily purchase count and spend per merchant."""
    return reports.merchant_daily_spend(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def weekly_active_buyers(spark, source_dir):
    """Buyers, purchases and first-time buyers per week."""
    return reports.weekly_active_buyers(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def status_mix_by_category(spark, source_dir):
    """Transactions and amounts per merchant category, status and type."""
    wh = _wh(spark, source_dir, "raw_transactions", "raw_merchants")
    return reports.status_mix_by_category(wh.stg_transactions, wh.dim_merchant)


def customer_360(spark, source_dir):
    """One wide row per customer: profile, products, spend and campaign reach."""
    wh = _wh(spark, source_dir, *RAW_TABLES)
    return reports.customer_360(wh.dim_customer, wh.customer_products, wh.customer_spend_profile,
                                wh.campaign_conversion_corrected)


def card_usage_anomalies(spark, source_dir):
    """Approved transactions on another customer's card or before the card existed."""
    wh = _wh(spark, source_dir, "raw_transactions", "raw_cards", "raw_customers", "raw_merchants")
    return reports.card_usage_anomalies(wh.transactions, wh.stg_cards)


def late_arrival_report(spark, source_dir):
    """Rows loaded, late rows and worst lateness per load day."""
    raw = read_extract(spark, source_dir, "raw_transactions", keep_load_ts=True)
    return loading.late_arrival_report(raw)


# --- history, layouts and the full build ----------------------------------------------

def customer_history_scd2(spark, source_dir):
    """Type 2 history of each customer's risk segment and region."""
    return _wh(spark, source_dir, "raw_customers").customer_history


def write_partitioned_transactions(spark, source_dir):
    """Transaction fact stored by day, clustered by customer and merchant."""
    fact = _wh(spark, source_dir, *_FACT_SOURCES).fact_transaction
    return write_partitioned(fact, fresh_path(spark, "fact_transaction_by_day"), "transaction_date",
                             "transaction_day", ["customer_id", "merchant_id"], "transaction_id")


def write_partitioned_events(spark, source_dir):
    """Event fact stored by day, clustered by campaign and customer."""
    fact = _wh(spark, source_dir, *_EVENT_SOURCES).fact_campaign_event
    return write_partitioned(fact, fresh_path(spark, "fact_campaign_event_by_day"), "event_date",
                             "event_day", ["campaign_id", "customer_id"], "event_id")


def incremental_upsert(spark, source_dir):
    """Transaction fact maintained one load day at a time; equals a full rebuild."""
    wh = _wh(spark, source_dir, "raw_customers", "raw_merchants")
    raw = read_extract(spark, source_dir, "raw_transactions", keep_load_ts=True)
    root = fresh_path(spark, "fact_transaction_incremental")
    batches = history.stage_load_batches(raw, f"{root}/incoming")
    return history.incremental_upsert(spark, batches, wh.dim_customer, wh.dim_merchant, root, RUN_AS_OF)


def export_final_tables(spark, source_dir):
    """The six final tables exported as headed CSV and confirmed on read-back."""
    wh = _wh(spark, source_dir, "raw_customers", "raw_transactions", "raw_merchants", "raw_campaigns",
             "raw_campaign_events")
    root = fresh_path(spark, "export")
    tables = store_final_tables(wh, f"{root}/tables")
    return export_tables(tables, f"{root}/csv")


def build_warehouse(spark, source_dir, as_of=RUN_AS_OF, campaign=MAIN_CAMPAIGN):
    """Full refresh at a run time: cleaning, stored tables, CSV exports and the quality report."""
    return _build_warehouse(spark, source_dir, fresh_path(spark, "warehouse"), as_of, campaign)


def campaign_customer_report(spark, source_dir, campaign=MAIN_CAMPAIGN, as_of=RUN_AS_OF):
    """Full run over a folder of extracts at a run time: one campaign's customers with region,
    city, risk segment and conversion."""
    return _campaign_customer_report(spark, source_dir, fresh_path(spark, "campaign_report"), campaign, as_of)


# --- approximate dashboards, samples, groups and models --------------------------------

def approx_daily_reach(spark, source_dir):
    """Estimated distinct customers sent per campaign and day."""
    return analytics.approx_daily_reach(_wh(spark, source_dir, "raw_campaign_events").stg_campaign_events)


def approx_ticket_quantiles(spark, source_dir):
    """Approximate purchase ticket quantiles per merchant category."""
    return analytics.approx_ticket_quantiles(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def approx_heavy_merchants(spark, source_dir):
    """Merchants carrying at least one percent of transactions, with estimated shares."""
    return analytics.approx_heavy_merchants(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def shared_card_groups(spark, source_dir):
    """Groups of customers linked through shared cards."""
    wh = _wh(spark, source_dir, "raw_transactions", "raw_cards")
    return analytics.shared_card_groups(wh.stg_transactions, wh.stg_cards)


def stratified_transaction_sample(spark, source_dir):
    """A reproducible one-percent sample of transactions in every merchant category."""
    return analytics.stratified_transaction_sample(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def customer_segments(spark, source_dir):
    """Spending segments of purchasing customers from recency, frequency and spend."""
    return analytics.customer_segments(_wh(spark, source_dir, *_FACT_SOURCES).customer_spend_profile)


def conversion_propensity(spark, source_dir):
    """Conversion likelihood of each customer the main campaign addressed."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return analytics.conversion_propensity(wh.campaign_conversion_corrected, wh.transactions,
                                           wh.dim_customer, wh.customer_history, wh.dim_campaign)


def transaction_anomaly_flags(spark, source_dir):
    """Transactions unusual for their customer or merchant."""
    return analytics.transaction_anomaly_flags(_wh(spark, source_dir, *_FACT_SOURCES).transactions)


def campaign_summary(spark, source_dir):
    """One dashboard row per campaign from the corrected mart."""
    return reports.campaign_summary(_wh(spark, source_dir, *_MART_SOURCES).campaign_conversion_corrected)


def conversion_by_campaign_segment(spark, source_dir):
    """Conversion per campaign and customer risk segment."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return reports.conversion_by_campaign_segment(wh.campaign_conversion_corrected, wh.dim_customer)


# --- contacts and what follows them -----------------------------------------------------

def contact_pressure(spark, source_dir):
    """Reaction to campaign messages by the number of messages shortly before."""
    return contacts.contact_pressure(_wh(spark, source_dir, "raw_campaign_events").stg_campaign_events, RUN_AS_OF)


def last_touch_attribution(spark, source_dir):
    """Each purchase credited to the customer's last campaign contact before it."""
    wh = _wh(spark, source_dir, "raw_transactions", "raw_campaign_events")
    return contacts.last_touch_attribution(wh.approved_transactions, wh.stg_campaign_events, RUN_AS_OF)


def campaign_target_fit(spark, source_dir):
    """Per campaign, reached customers with and without a card of its target product."""
    wh = _wh(spark, source_dir, *_MART_SOURCES, "raw_cards")
    return contacts.campaign_target_fit(wh.campaign_conversion_corrected, wh.stg_campaign_events, wh.stg_cards,
                                        wh.dim_campaign, RUN_AS_OF)


def campaign_repeat_purchase(spark, source_dir):
    """Share of each campaign's converted customers who buy again after it ends."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return outcomes.campaign_repeat_purchase(wh.campaign_conversion_corrected, wh.approved_transactions,
                                             wh.dim_campaign, RUN_AS_OF)


def merchant_campaign_uplift(spark, source_dir):
    """Growth of reached customers' daily spend during each campaign, per merchant category."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return outcomes.merchant_campaign_uplift(wh.campaign_conversion_corrected, wh.transactions, wh.dim_campaign,
                                             RUN_AS_OF)


def card_activation_lag(spark, source_dir):
    """Days from card creation to first use, per card type and month of creation."""
    wh = _wh(spark, source_dir, "raw_cards", "raw_transactions")
    return outcomes.card_activation_lag(wh.stg_cards, wh.approved_transactions)


def campaign_daily_progress(spark, source_dir):
    """What each morning's run would have reported per campaign."""
    events, txns = (read_extract(spark, source_dir, t, keep_load_ts=True)
                    for t in ("raw_campaign_events", "raw_transactions"))
    return progress.campaign_daily_progress(events, txns, _wh(spark, source_dir, "raw_campaigns").dim_campaign,
                                            RUN_AS_OF)


# --- journeys through a campaign ----------------------------------------------------------

def _qualifying(wh: Warehouse) -> DataFrame:
    """The corrected mart's qualifying purchases, one per campaign whose period holds it."""
    return marts.campaign_transactions(wh.approved_transactions, wh.dim_campaign, wh.installments)


def customer_journeys(spark, source_dir):
    """Every campaign message followed from sent to opened, clicked and bought."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return journeys.customer_journeys(wh.stg_campaign_events, _qualifying(wh), RUN_AS_OF)


def conversion_over_time(spark, source_dir):
    """Share of reached customers converted within n days of the first message."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return journeys.conversion_over_time(wh.stg_campaign_events, _qualifying(wh), wh.dim_campaign, RUN_AS_OF)


def channel_removal_effect(spark, source_dir):
    """Conversions that each campaign would lose without one of its contact channels."""
    wh = _wh(spark, source_dir, *_MART_SOURCES)
    return journeys.channel_removal_effect(wh.campaign_conversion_corrected, wh.stg_campaign_events, _qualifying(wh),
                                           RUN_AS_OF)


def rolling_reach(spark, source_dir):
    """Approximate customers reached in the 28 days up to each date, from stored daily summaries."""
    events = _wh(spark, source_dir, "raw_campaign_events").stg_campaign_events
    summaries = materialize_table(reach.reach_summaries(events, RUN_AS_OF), fresh_path(spark, "reach-summaries"))
    return reach.rolling_reach(summaries, RUN_AS_OF.date())


# --- merchants ------------------------------------------------------------------------------

def merchant_identity_links(spark, source_dir):
    """Pairs of merchant ids that may be the same shop."""
    return merchants.merchant_identity_links(_wh(spark, source_dir, "raw_merchants").dim_merchant)


def merchant_spend_shifts(spark, source_dir):
    """Days on which a merchant's usual daily spend moved to a new level."""
    return merchants.merchant_spend_shifts(_wh(spark, source_dir, "raw_transactions").approved_transactions, LAST_DAY)


def next_merchants(spark, source_dir):
    """Ten merchants that each customer is likely to use next, as known on the first of June."""
    wh = Warehouse.from_directory(spark, source_dir, OFFERS_AS_OF, tables=("raw_transactions", "raw_merchants"))
    return merchants.next_merchants(wh.approved_transactions, wh.dim_merchant)


def instalment_receivables(spark, source_dir):
    """What customers still owe on instalment purchases at each month's end."""
    txns = _wh(spark, source_dir, "raw_transactions").approved_transactions
    return outcomes.instalment_receivables(txns, LAST_DAY.replace(day=1))
