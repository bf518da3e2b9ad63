"""Domain constants of the campaign warehouse.

These values are part of the data contract of the issuer's extracts: placeholder
ids, accepted status and type values and the converting campaign. They are
defaults; every function that uses them takes them as a parameter.
"""

from __future__ import annotations

# Text values that the extracts use for "no value". A raw cell equal to one of
# these, exactly and case-sensitively, is read as null (pandas' default NA tokens).
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Placeholder ids the source systems write when the real reference is unknown.
CUSTOMER_SENTINEL = "CUST_NO_EXISTE"
ACCOUNT_SENTINEL = "ACC_NO_EXISTE"
CARD_SENTINEL = "CARD_NO_EXISTE"
MERCHANT_SENTINEL = "MERC_NO_EXISTE"
CAMPAIGN_SENTINEL = "CMP_NO_EXISTE"

# Transaction ids with this prefix are test transactions.
TEST_TRANSACTION_PREFIX = "TXN999999"

# Accepted values, compared after lower-casing and without trimming.
ACCOUNT_STATUSES = ("active", "inactive", "blocked", "closed")
CARD_STATUSES = ("active", "inactive", "blocked", "expired")
TRANSACTION_STATUSES = ("approved", "reversed", "rejected", "pending")
TRANSACTION_TYPES = ("purchase", "refund", "withdrawal")
EVENT_TYPES = ("sent", "opened", "clicked")
INTERACTION_TYPES = ("opened", "clicked")

# The campaign the conversion mart converts, and its instalment count.
MAIN_CAMPAIGN = "CMP2026053CSI"
CAMPAIGN_INSTALLMENTS = 3

# Raw extracts: business columns in file order; the key is the first column.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id", "created_at", "birth_date", "gender", "region",
                      "city", "customer_status", "risk_segment", "income_range"),
    "raw_accounts": ("account_id", "customer_id", "account_type", "created_at", "status"),
    "raw_cards": ("card_id", "customer_id", "account_id", "card_type", "created_at", "status"),
    "raw_transactions": ("transaction_id", "customer_id", "card_id", "merchant_id",
                         "transaction_date", "amount", "currency", "installments",
                         "transaction_status", "transaction_type"),
    "raw_merchants": ("merchant_id", "merchant_name", "merchant_category", "region", "city"),
    "raw_campaigns": ("campaign_id", "campaign_name", "start_date", "end_date",
                      "campaign_type", "target_product"),
    "raw_campaign_events": ("event_id", "campaign_id", "customer_id", "event_date",
                            "event_type", "channel"),
}
RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# The load time column the landing zone adds to some extracts.
LOAD_TS = "load_ts"

# Final tables of the warehouse, in build order.
FINAL_TABLES = ("dim_customer", "dim_merchant", "dim_campaign",
                "fact_transaction", "fact_campaign_event", "mart_campaign_conversion")
