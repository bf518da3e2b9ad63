"""Data-quality checks, the quality report and audits of the raw extracts.

Checks report and never stop a build. Each check is a small aggregate; the
report gathers all seven into one seven-row table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.parsing import is_plain_number, parse_date, parse_timestamp, timestamp_literal
from campaignlens.operators.aggregates import count_matching, find_duplicate_keys
from campaignlens.operators.joins import find_orphans
from campaignlens.settings import (
    EVENT_TYPES,
    RAW_COLUMNS,
    TRANSACTION_STATUSES,
)

CHECK_NAMES = {
    1: "duplicate customer ids in dim_customer",
    2: "fact_transaction rows without customer_id",
    3: "fact_transaction rows with unknown customer",
    4: "fact_transaction rows with negative amount",
    5: "fact_transaction rows dated after the run time",
    6: "duplicate event ids in fact_campaign_event",
    7: "unknown statuses in fact_transaction",
}


def check_unique_customers(dim: DataFrame) -> DataFrame:
    """Customer ids on more than one dimension row, with their count ``n``."""
    return find_duplicate_keys(dim, ["customer_id"])


def check_null_customers(fact: DataFrame) -> DataFrame:
    """One row: fact transactions without a customer id."""
    return count_matching(fact, F.col("customer_id").isNull())


def check_orphan_transactions(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row: fact transactions whose customer is not in the dimension (null included)."""
    orphans = find_orphans(fact.select("customer_id"), dim, "customer_id")
    return orphans.groupBy().agg(F.count(F.lit(1)).alias("violations"))


def check_negative_amounts(fact: DataFrame) -> DataFrame:
    """One row: fact transactions with an amount below zero."""
    return count_matching(fact, F.col("amount") < 0)


def check_future_transactions(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: fact transactions dated after ``as_of``."""
    return count_matching(fact, F.col("transaction_date") > timestamp_literal(as_of))


def check_duplicate_events(fact: DataFrame) -> DataFrame:
    """Event ids on more than one fact row, with their count ``n``."""
    return find_duplicate_keys(fact, ["event_id"])


def check_unknown_statuses(fact: DataFrame) -> DataFrame:
    """Distinct non-null statuses outside the known four (exact, case-sensitive)."""
    return (fact.filter(F.col("transaction_status").isNotNull()
                        & ~F.col("transaction_status").isin(list(TRANSACTION_STATUSES)))
            .select("transaction_status").distinct())


def _count_rows(df: DataFrame) -> DataFrame:
    return df.groupBy().agg(F.count(F.lit(1)).alias("violations"))


def quality_report(dim_customers: DataFrame, fact_txns: DataFrame, fact_events: DataFrame,
                   as_of: dt.datetime) -> DataFrame:
    """The seven checks reduced to one violation count each: check_id, check_name, violations.

    The four fact-only checks share one pass over the fact.
    """
    fact_counts = fact_txns.groupBy().agg(
        F.count_if(F.col("customer_id").isNull()).alias("c2"),
        F.count_if(F.coalesce(F.col("amount") < 0, F.lit(False))).alias("c4"),
        F.count_if(F.coalesce(F.col("transaction_date") > timestamp_literal(as_of), F.lit(False))).alias("c5"))
    parts = [
        _count_rows(check_unique_customers(dim_customers)).select(F.lit(1).alias("check_id"), "violations"),
        fact_counts.select(F.lit(2).alias("check_id"), F.col("c2").alias("violations")),
        check_orphan_transactions(fact_txns, dim_customers).select(F.lit(3).alias("check_id"), "violations"),
        fact_counts.select(F.lit(4).alias("check_id"), F.col("c4").alias("violations")),
        fact_counts.select(F.lit(5).alias("check_id"), F.col("c5").alias("violations")),
        _count_rows(check_duplicate_events(fact_events)).select(F.lit(6).alias("check_id"), "violations"),
        _count_rows(check_unknown_statuses(fact_txns)).select(F.lit(7).alias("check_id"), "violations"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    name = F.element_at(F.create_map(*[x for k, v in CHECK_NAMES.items() for x in (F.lit(k), F.lit(v))]),
                        F.col("check_id"))
    return report.select(F.col("check_id").cast("int").alias("check_id"), name.alias("check_name"),
                         F.col("violations").cast("bigint").alias("violations"))


def report_line(report: DataFrame) -> Column:
    """The report's text line: 'label: value'."""
    return F.concat_ws(": ", F.col("check_name"), F.col("violations").cast("string"))


def quality_alerts(report: DataFrame, thresholds: Mapping[int, int] | None = None,
                   default_threshold: int = 0) -> DataFrame:
    """Checks whose violations exceed their threshold (``default_threshold`` unless given)."""
    thresholds = dict(thresholds or {})
    t = F.lit(default_threshold).cast("bigint")
    for check_id, value in thresholds.items():
        t = F.when(F.col("check_id") == check_id, F.lit(value).cast("bigint")).otherwise(t)
    return (report.select("check_id", "violations", t.alias("threshold"))
            .filter(F.col("violations") > F.col("threshold")))


# --- raw extract audits ------------------------------------------------------------

def key_profile(raw: DataFrame, table: str) -> DataFrame:
    """Rows, missing keys, distinct keys, repeated keys and exact repeats of one extract.

    Two grouped passes with partial aggregation: first by the whole row (row
    multiplicity), then by the key, so a very hot key is combined in each task.
    """
    cols = list(RAW_COLUMNS[table])
    key = cols[0]
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    k = F.col(key)
    return per_key.groupBy().agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_total"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(k).cast("bigint").alias("distinct_keys"),
        F.count_if(k.isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias("repeated_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct_rows"), F.lit(0)))
        .cast("bigint").alias("exact_repeats"),
    ).select(F.lit(table).alias("source"), "*")


def raw_key_profile(raws: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`key_profile` of every given raw extract, one row each."""
    parts = [key_profile(df, name) for name, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Which raw columns are typed by cleaning, and how.
CAST_RULES: tuple[tuple[str, str, str], ...] = (
    ("raw_customers", "created_at", "timestamp"),
    ("raw_customers", "birth_date", "date"),
    ("raw_accounts", "created_at", "timestamp"),
    ("raw_cards", "created_at", "timestamp"),
    ("raw_transactions", "transaction_date", "timestamp"),
    ("raw_transactions", "amount", "number"),
    ("raw_transactions", "installments", "number"),
    ("raw_campaigns", "start_date", "date"),
    ("raw_campaigns", "end_date", "date"),
    ("raw_campaign_events", "event_date", "timestamp"),
)


def _fails(col: str, kind: str) -> Column:
    c = F.col(col)
    ok = {"timestamp": parse_timestamp(c).isNotNull(), "date": parse_date(c).isNotNull(),
          "number": F.coalesce(is_plain_number(c), F.lit(False))}[kind]
    return c.isNotNull() & ~ok


def cast_failures(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null raw values that do not parse, per table and typed column (always ten rows).

    One aggregate pass per table counts all of its typed columns at once.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in CAST_RULES):
        checks = [(c, _fails(c, k)) for t, c, k in CAST_RULES if t == table]
        parts.append(_count_each(raws[table], checks).select(
            F.lit(table).alias("source"), F.col("name").alias("column_name"), F.col("n").alias("failures")))
    return reduce(DataFrame.unionByName, parts)


def _count_each(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row (name, n) per check: the rows that meet it, all counted in one pass."""
    counts = df.groupBy().agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks])
    pairs = [part for name, _ in checks for part in (F.lit(name), F.col(name))]
    return counts.select(F.stack(F.lit(len(checks)), *pairs).alias("name", "n"))


#: Checks of keys and references: defect, extract, column, kind of id. Without a defect the column only makes ids known.
ID_RULES: tuple[tuple[str | None, str, str, str], ...] = (
    ("duplicate_customers", "raw_customers", "customer_id", "customer"),
    ("duplicate_merchants", "raw_merchants", "merchant_id", "merchant"),
    ("duplicate_events", "raw_campaign_events", "event_id", "event"),
    ("duplicate_transactions", "raw_transactions", "transaction_id", "transaction"),
    (None, "raw_accounts", "account_id", "account"),
    (None, "raw_cards", "card_id", "card"),
    (None, "raw_campaigns", "campaign_id", "campaign"),
)
REFERENCE_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("account_unknown_customer", "raw_accounts", "customer_id", "customer"),
    ("card_unknown_account", "raw_cards", "account_id", "account"),
    ("event_unknown_campaign", "raw_campaign_events", "campaign_id", "campaign"),
    ("event_unknown_customer", "raw_campaign_events", "customer_id", "customer"),
    ("transaction_unknown_customer", "raw_transactions", "customer_id", "customer"),
    ("transaction_unknown_card", "raw_transactions", "card_id", "card"),
    ("transaction_unknown_merchant", "raw_transactions", "merchant_id", "merchant"),
)


def _id_defects(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (defect, source, affected_rows) with repeated keys or references that match no key.

    Each extract is read once: its ids are counted by kind, value and use, and a
    value's counts from all extracts meet in one group, without any join.
    """
    rules = [*((d, t, c, kind, True) for d, t, c, kind in ID_RULES),
             *((d, t, c, kind, False) for d, t, c, kind in REFERENCE_RULES)]
    uses = []
    for table in dict.fromkeys(t for _, t, *_ in rules):
        ids = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"), F.lit("key" if own else d).alias("use"))
               for d, t, c, kind, own in rules if t == table]
        uses.append(raws[table].select(F.inline(F.array(*ids))))
    used = lambda use: F.count_if(F.col("use") == use)
    counts = reduce(DataFrame.unionByName, uses).groupBy("kind", "value").agg(
        used("key").alias("key"), *[used(d).alias(d) for d, *_ in REFERENCE_RULES])
    known = F.col("value").isNotNull() & (F.col("key") > 0)
    totals = [F.sum(F.when((F.col("kind") == kind) & F.col("value").isNotNull() & (F.col("key") > 1), F.col("key"))
                    if own else F.when(~known, F.col(d))) for d, _, _, kind, own in rules if d]
    found = [(d, t) for d, t, *_ in rules if d]
    summed = counts.groupBy().agg(*[F.coalesce(n, F.lit(0)).alias(d) for n, (d, _) in zip(totals, found)])
    return summed.select(F.stack(F.lit(len(found)), *[x for d, t in found for x in (F.lit(d), F.lit(t), F.col(d))])
                         .alias("defect", "source", "affected_rows"))


def audit_raw_defects(raws: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Rows affected by each kind of planted defect in the raw extracts, plus failed casts.

    Columns: defect, source, affected_rows. Each extract is read twice: once for all
    tests of single rows, casts included, and once for its keys and references.
    Placeholders and unknown ids both count as unknown references.
    """
    ts, day = timestamp_literal(as_of), F.lit(as_of.date())
    start, end = parse_date("start_date"), parse_date("end_date")
    amount = F.when(is_plain_number("amount"), F.col("amount").try_cast("decimal(38,3)"))
    row_checks: dict[str, list[tuple[str, Column]]] = {
        "raw_customers": [
            ("missing_customer_id", F.col("customer_id").isNull()),
            ("future_customer_date", (parse_date("birth_date") > day) | (parse_timestamp("created_at") > ts))],
        "raw_campaigns": [("invalid_campaign_dates", start.isNull() | end.isNull() | (start > end))],
        "raw_campaign_events": [
            ("invalid_event_type", ~F.coalesce(F.lower("event_type").isin(list(EVENT_TYPES)), F.lit(False)))],
        "raw_transactions": [("negative_amount", amount < 0),
                             ("future_transaction", parse_timestamp("transaction_date") > ts)],
    }
    for table, col, kind in CAST_RULES:
        row_checks.setdefault(table, []).append((f"failed_cast:{col}", _fails(col, kind)))
    parts = [_count_each(raws[table], checks).select(F.col("name").alias("defect"), F.lit(table).alias("source"),
                                                     F.col("n").alias("affected_rows"))
             for table, checks in row_checks.items()]
    return reduce(DataFrame.unionByName, [*parts, _id_defects(raws)])
