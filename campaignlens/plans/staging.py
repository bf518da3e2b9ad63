"""Staging models: clean, type and deduplicate each raw extract.

Order matters and is the same everywhere: drop rows whose keys are missing or
placeholders, type and normalise, keep the latest version per key, and only
then validate that version. An invalid newest version therefore removes its key
instead of letting an older version through.

All inputs are raw extracts with the null-token rule already applied
(see :mod:`campaignlens.sources.raw`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.parsing import parse_date, parse_timestamp, timestamp_literal
from campaignlens.operators.aggregates import expand_counts
from campaignlens.operators.cleaning import (
    cast_temporal,
    drop_sentinel_keys,
    keep_accepted_values,
    keep_latest,
    keep_valid_periods,
    latest_first,
    normalize_case,
    rank_versions,
    real_id,
)
from campaignlens.settings import (
    ACCOUNT_SENTINEL,
    ACCOUNT_STATUSES,
    CAMPAIGN_SENTINEL,
    CARD_SENTINEL,
    CARD_STATUSES,
    CUSTOMER_SENTINEL,
    EVENT_TYPES,
    MERCHANT_SENTINEL,
    RAW_COLUMNS,
    TEST_TRANSACTION_PREFIX,
    TRANSACTION_STATUSES,
    TRANSACTION_TYPES,
)


def _as_date(as_of: dt.datetime | dt.date) -> dt.date:
    return as_of.date() if isinstance(as_of, dt.datetime) else as_of


def _as_ts(as_of: dt.datetime | dt.date) -> dt.datetime:
    return as_of if isinstance(as_of, dt.datetime) else dt.datetime.combine(as_of, dt.time())


# --- typed projections, shared by the models and their reject reports -------------

def _customer_columns() -> list[Column]:
    return [F.col("customer_id"), parse_timestamp("created_at").alias("created_at"),
            parse_date("birth_date").alias("birth_date"), F.upper("gender").alias("gender"),
            F.col("region"), F.col("city"), F.lower("customer_status").alias("customer_status"),
            F.lower("risk_segment").alias("risk_segment"), F.col("income_range")]


def _account_columns() -> list[Column]:
    return [F.col("account_id"), F.col("customer_id"), F.lower("account_type").alias("account_type"),
            parse_timestamp("created_at").alias("created_at"), F.lower("status").alias("status")]


def _card_columns() -> list[Column]:
    return [F.col("card_id"), F.col("customer_id"), F.col("account_id"),
            F.lower("card_type").alias("card_type"),
            parse_timestamp("created_at").alias("created_at"), F.lower("status").alias("status")]


def _transaction_columns() -> list[Column]:
    return [F.col("transaction_id"), F.col("customer_id"), F.col("card_id"), F.col("merchant_id"),
            parse_timestamp("transaction_date").alias("transaction_date"), F.col("amount"),
            F.col("currency"), F.col("installments"),
            F.lower("transaction_status").alias("transaction_status"),
            F.lower("transaction_type").alias("transaction_type")]


def _event_columns() -> list[Column]:
    return [F.col("event_id"), F.col("campaign_id"), F.col("customer_id"),
            parse_timestamp("event_date").alias("event_date"),
            F.lower("event_type").alias("event_type"), F.lower("channel").alias("channel")]


def transaction_keys_ok() -> Column:
    """Row test of transactions before ranking: real id and real references."""
    return (F.col("transaction_id").isNotNull()
            & ~F.col("transaction_id").startswith(TEST_TRANSACTION_PREFIX)
            & real_id("customer_id", CUSTOMER_SENTINEL) & real_id("card_id", CARD_SENTINEL)
            & real_id("merchant_id", MERCHANT_SENTINEL))


def transaction_valid(as_of: dt.datetime) -> Column:
    """Test of a typed transaction version: past date, known status and type."""
    return (F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= timestamp_literal(_as_ts(as_of)))
            & F.col("transaction_status").isin(list(TRANSACTION_STATUSES))
            & F.col("transaction_type").isin(list(TRANSACTION_TYPES)))


def event_keys_ok() -> Column:
    """Row test of campaign events before ranking: id present, real customer and campaign."""
    return (F.col("event_id").isNotNull() & real_id("customer_id", CUSTOMER_SENTINEL)
            & real_id("campaign_id", CAMPAIGN_SENTINEL))


def event_valid() -> Column:
    """Test of a typed event version: a known event type. Dates are not tested."""
    return F.col("event_type").isin(list(EVENT_TYPES))


# --- models ----------------------------------------------------------------------

def stg_customers(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest version per customer, kept only when its birth date is real and not after ``as_of``.

    A future ``created_at`` is kept; status and creation time are not validated.
    """
    keyed = drop_sentinel_keys(raw, {"customer_id": CUSTOMER_SENTINEL})
    latest = keep_latest(keyed.select(*_customer_columns()), ["customer_id"], "created_at")
    return latest.filter(F.col("birth_date").isNotNull()
                         & (F.col("birth_date") <= F.lit(_as_date(as_of))))


def stg_accounts(raw: DataFrame) -> DataFrame:
    """Latest version per account with a real owner; dropped unless its status is known."""
    keyed = drop_sentinel_keys(raw, {"account_id": ACCOUNT_SENTINEL, "customer_id": CUSTOMER_SENTINEL})
    latest = keep_latest(keyed.select(*_account_columns()), ["account_id"], "created_at")
    return keep_accepted_values(latest, {"status": ACCOUNT_STATUSES})


def stg_cards(raw: DataFrame) -> DataFrame:
    """Latest version per card with real customer and account; dropped unless its status is known."""
    keyed = drop_sentinel_keys(raw, {"card_id": CARD_SENTINEL, "customer_id": CUSTOMER_SENTINEL,
                                     "account_id": ACCOUNT_SENTINEL})
    latest = keep_latest(keyed.select(*_card_columns()), ["card_id"], "created_at")
    return keep_accepted_values(latest, {"status": CARD_STATUSES})


def stg_transactions(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest version per transaction; kept when dated by ``as_of`` with known status and type.

    Test ids and placeholder references drop first. Amount, currency and
    instalments stay text here; the fact types them.
    """
    keyed = raw.filter(transaction_keys_ok())
    latest = keep_latest(keyed.select(*_transaction_columns()), ["transaction_id"], "transaction_date")
    return latest.filter(transaction_valid(as_of))


def stg_merchants(raw: DataFrame) -> DataFrame:
    """One row per merchant id: the greatest name (code-point order, null names last)."""
    keyed = drop_sentinel_keys(raw, {"merchant_id": MERCHANT_SENTINEL})
    typed = keyed.select("merchant_id", "merchant_name",
                         F.lower("merchant_category").alias("merchant_category"), "region", "city")
    return keep_latest(typed, ["merchant_id"], "merchant_name")


def stg_campaigns(raw: DataFrame) -> DataFrame:
    """Campaigns with a real id and ordered, parseable dates. Not deduplicated."""
    keyed = drop_sentinel_keys(raw, {"campaign_id": CAMPAIGN_SENTINEL}).select(*RAW_COLUMNS["raw_campaigns"])
    typed = cast_temporal(normalize_case(keyed, lower=["campaign_type", "target_product"]),
                          dates=["start_date", "end_date"])
    return keep_valid_periods(typed, "start_date", "end_date")


def stg_campaign_events(raw: DataFrame) -> DataFrame:
    """Latest version per event, kept when its type is sent, opened or clicked.

    Null and future event dates stay.
    """
    keyed = raw.filter(event_keys_ok())
    latest = keep_latest(keyed.select(*_event_columns()), ["event_id"], "event_date")
    return latest.filter(event_valid())


# --- quarantine of rows that cleaning drops ----------------------------------------

def _rejects(raw: DataFrame, table: str, key: str, order_col: str, typed: list[Column], retyped: list[str],
             key_reason: Column, version_reason: Column) -> DataFrame:
    """Raw rows cleaning does not keep, with the first failing reason.

    Exact repeats are collapsed to one row with their number of copies (partial
    aggregation, so a hot group of copies is reduced inside each task). The version
    each key keeps is found as in the staging model (latest typed value, then the
    other typed columns), with the raw text as a final tie-break; only the ``retyped``
    columns differ from their raw text, so only they are carried along twice. It is a
    ``row_number() = 1`` filter, which Spark limits before the shuffle. Joined by key,
    it tells the superseded rows; copies are expanded back to rows at the end.
    """
    raw_cols = list(RAW_COLUMNS[table])
    copies = raw.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_key_reason", key_reason)
    typed_names = {c: f"_v_{c}" if c in retyped else c for c in raw_cols}
    versions = (raw.filter(key_reason.isNull())
                .select(*raw_cols, *[t.alias(typed_names[c]) for c, t in zip(raw_cols, typed) if c in retyped]))
    order = latest_first(typed_names[order_col],
                         tie_cols=[n for c, n in typed_names.items() if c not in (key, order_col)] + retyped)
    kept = (rank_versions(versions, [key], order, "_rank").filter(F.col("_rank") == 1)
            .select(key, F.struct(*[c for c in raw_cols if c != key]).alias("_kept"),
                    version_reason.alias("_version_reason")))
    is_kept = F.struct(*[c for c in raw_cols if c != key]).eqNullSafe(F.col("_kept"))
    part = lambda reason, n: F.struct(reason.alias("reason"), n.cast("long").alias("_copies"))
    whole_group = F.coalesce(F.col("_key_reason"), F.when(~is_kept, F.lit("superseded")))
    reasons = (F.when(whole_group.isNotNull(), F.array(part(whole_group, F.col("_copies"))))
               .otherwise(F.array(part(F.lit("superseded"), F.col("_copies") - 1),
                                  part(F.col("_version_reason"), F.lit(1)))))
    rejected = (copies.join(kept, key, "left").select(*raw_cols, F.explode(reasons).alias("_part"))
                .select(*raw_cols, "_part.*").filter(F.col("reason").isNotNull() & (F.col("_copies") > 0)))
    return expand_counts(rejected, "_copies").select(*raw_cols, "reason")


def transaction_rejects(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every raw transaction row stg_transactions does not keep, with the first reason:
    missing_id, test_id, bad_reference, superseded, bad_date, future_date,
    unknown_status or unknown_type. Rejects plus cleaned rows equal the raw rows."""
    key_reason = (F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
                  .when(F.col("transaction_id").startswith(TEST_TRANSACTION_PREFIX), F.lit("test_id"))
                  .when(~(real_id("customer_id", CUSTOMER_SENTINEL) & real_id("card_id", CARD_SENTINEL)
                          & real_id("merchant_id", MERCHANT_SENTINEL)), F.lit("bad_reference")))
    d = F.col("_v_transaction_date")
    version_reason = (F.when(d.isNull(), F.lit("bad_date"))
                      .when(d > timestamp_literal(_as_ts(as_of)), F.lit("future_date"))
                      .when(~F.coalesce(F.col("_v_transaction_status").isin(list(TRANSACTION_STATUSES)),
                                        F.lit(False)), F.lit("unknown_status"))
                      .when(~F.coalesce(F.col("_v_transaction_type").isin(list(TRANSACTION_TYPES)),
                                        F.lit(False)), F.lit("unknown_type")))
    return _rejects(raw, "raw_transactions", "transaction_id", "transaction_date",
                    _transaction_columns(), ["transaction_date", "transaction_status", "transaction_type"],
                    key_reason, version_reason)


def event_rejects(raw: DataFrame) -> DataFrame:
    """Every raw event row stg_campaign_events does not keep, with the first reason:
    missing_id, bad_reference, superseded or unknown_type."""
    key_reason = (F.when(F.col("event_id").isNull(), F.lit("missing_id"))
                  .when(~(real_id("customer_id", CUSTOMER_SENTINEL)
                          & real_id("campaign_id", CAMPAIGN_SENTINEL)), F.lit("bad_reference")))
    version_reason = F.when(~F.coalesce(F.col("_v_event_type").isin(list(EVENT_TYPES)), F.lit(False)),
                            F.lit("unknown_type"))
    return _rejects(raw, "raw_campaign_events", "event_id", "event_date",
                    _event_columns(), ["event_date", "event_type", "channel"], key_reason, version_reason)
