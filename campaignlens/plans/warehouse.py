"""The warehouse as one object: raw extracts in, every model available lazily.

``Warehouse`` wires the staging, mart and report functions together for one
run time (``as_of``, fixed once per run). Nothing is computed until a model is
written or collected; models used by several outputs are simply referenced
again and Catalyst plans each output as one query.

``build_warehouse`` is the full refresh: it stores the dimensions, facts and
mart (each later step reads the stored copy, not the lineage), exports them as
CSV and writes the quality report.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.plans import marts, quality, reports, staging
from campaignlens.plans.history import customer_history_scd2
from campaignlens.settings import CAMPAIGN_INSTALLMENTS, FINAL_TABLES, MAIN_CAMPAIGN, RAW_TABLES
from campaignlens.sources.raw import load_raw_sources
from campaignlens.sources.tables import (
    export_csv,
    materialize_table,
    read_csv_export,
    write_text_report,
)

log = logging.getLogger(__name__)


class Warehouse:
    """Lazily built models over a set of raw extracts (null-token rule applied)."""

    def __init__(self, spark: SparkSession, raws: Mapping[str, DataFrame], as_of: dt.datetime,
                 main_campaign: str = MAIN_CAMPAIGN, installments: int = CAMPAIGN_INSTALLMENTS):
        self.spark = spark
        self.raws = dict(raws)
        self.as_of = as_of
        self.main_campaign = main_campaign
        self.installments = installments

    @classmethod
    def from_directory(cls, spark: SparkSession, source_dir: str, as_of: dt.datetime,
                       tables: tuple[str, ...] = RAW_TABLES, multi_line: bool = True, **kw) -> Warehouse:
        """Read the raw extracts found in ``source_dir`` (see ``sources.raw.read_extract``)."""
        raws = load_raw_sources(spark, source_dir, tables, multi_line=multi_line)
        return cls(spark, raws, as_of, **kw)

    def raw(self, name: str) -> DataFrame:
        if name not in self.raws:
            raise ValueError(f"raw source {name} was not loaded")
        return self.raws[name]

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("raw_customers"), self.as_of)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stg_accounts(self.raw("raw_accounts"))

    @cached_property
    def stg_cards(self) -> DataFrame:
        return staging.stg_cards(self.raw("raw_cards"))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw("raw_transactions"), self.as_of)

    @cached_property
    def stg_merchants(self) -> DataFrame:
        return staging.stg_merchants(self.raw("raw_merchants"))

    @cached_property
    def stg_campaigns(self) -> DataFrame:
        return staging.stg_campaigns(self.raw("raw_campaigns"))

    @cached_property
    def stg_campaign_events(self) -> DataFrame:
        return staging.stg_campaign_events(self.raw("raw_campaign_events"))

    # dimensions and facts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return marts.dim_merchant(self.stg_merchants)

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return marts.dim_campaign(self.stg_campaigns)

    @cached_property
    def fact_transaction(self) -> DataFrame:
        return marts.fact_transaction(self.stg_transactions, self.dim_customer, self.dim_merchant)

    @cached_property
    def transactions(self) -> DataFrame:
        """The transaction fact without the customer attribute (see ``marts.approved_transactions``)."""
        return marts.approved_transactions(self.stg_transactions, self.dim_merchant)

    @cached_property
    def approved_transactions(self) -> DataFrame:
        """Approved, typed transactions with no dimension attributes (what the marts read)."""
        return marts.approved_transactions(self.stg_transactions)

    @cached_property
    def fact_campaign_event(self) -> DataFrame:
        return marts.fact_campaign_event(self.stg_campaign_events, self.dim_customer, self.dim_campaign)

    # marts
    @cached_property
    def mart_campaign_conversion(self) -> DataFrame:
        return marts.mart_campaign_conversion(self.stg_campaign_events, self.approved_transactions,
                                              self.dim_campaign, self.main_campaign, self.installments,
                                              events_are_cleaned=True)

    @cached_property
    def campaign_conversion_corrected(self) -> DataFrame:
        return marts.campaign_conversion_corrected(self.stg_campaign_events, self.approved_transactions,
                                                   self.dim_campaign, self.as_of, self.installments)

    @cached_property
    def corrected_transactions(self) -> DataFrame:
        """The corrected mart's qualifying (campaign, transaction) pairs for reached customers."""
        pairs = marts.campaign_transactions(self.transactions, self.dim_campaign, self.installments)
        reached = self.campaign_conversion_corrected.select("campaign_id", "customer_id")
        return pairs.join(reached, ["campaign_id", "customer_id"], "left_semi")

    @cached_property
    def customer_history(self) -> DataFrame:
        return customer_history_scd2(self.raw("raw_customers"), self.dim_customer)

    @cached_property
    def customer_spend_profile(self) -> DataFrame:
        return reports.customer_spend_profile(self.transactions, self.as_of)

    @cached_property
    def customer_products(self) -> DataFrame:
        return reports.customer_products(self.dim_customer, self.stg_accounts, self.stg_cards)

    @cached_property
    def quality_report(self) -> DataFrame:
        return quality.quality_report(self.dim_customer, self.transactions,
                                      self.fact_campaign_event, self.as_of)

    def final_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in FINAL_TABLES}


def report_repeated_campaigns(campaigns: DataFrame, path: str) -> DataFrame:
    """Store (``campaign_id``, ``calendar_rows``) of ids that the calendar holds more than once, and log them.

    The event fact repeats the events of such a campaign, and its mart multiplies spend by them.
    """
    repeated = materialize_table(campaigns.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("calendar_rows"))
                                 .filter("calendar_rows > 1"), path)
    ids = [r["campaign_id"] for r in repeated.orderBy("campaign_id").limit(20).collect()]
    if ids:
        log.warning("campaign ids repeated in dim_campaign: %s", ", ".join(ids))
    return repeated


def _count_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"),
                                                                            "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_concurrently(actions: Mapping[str, Callable[[], DataFrame]], workers: int = 4) -> dict[str, DataFrame]:
    """Run independent Spark actions (such as table writes) from a small thread pool.

    Spark schedules jobs from several threads side by side, so small writes
    overlap instead of leaving cores idle between them.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: f.result() for name, f in futures.items()}


def store_final_tables(wh: Warehouse, out_dir: str) -> dict[str, DataFrame]:
    """Write dimensions, facts and the mart under ``out_dir``, each replacing its old copy.

    Later tables are built from the stored copies of earlier ones, so each model
    is computed once and a lost executor never re-runs the staging lineage.
    Tables of the same level are written concurrently.
    """
    dims = run_concurrently({
        name: (lambda name=name: materialize_table(getattr(wh, name), f"{out_dir}/{name}"))
        for name in ("dim_customer", "dim_merchant", "dim_campaign")})
    facts = run_concurrently({
        "fact_transaction": lambda: materialize_table(
            marts.fact_transaction(wh.stg_transactions, dims["dim_customer"], dims["dim_merchant"]),
            f"{out_dir}/fact_transaction"),
        "fact_campaign_event": lambda: materialize_table(
            marts.fact_campaign_event(wh.stg_campaign_events, dims["dim_customer"], dims["dim_campaign"]),
            f"{out_dir}/fact_campaign_event"),
    })
    stored = {**dims, **facts}
    stored["mart_campaign_conversion"] = materialize_table(
        marts.mart_campaign_conversion(stored["fact_campaign_event"], stored["fact_transaction"],
                                       stored["dim_campaign"], wh.main_campaign, wh.installments),
        f"{out_dir}/mart_campaign_conversion")
    return stored


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row (rows, fingerprint): the row count and the sum of a 64-bit hash of each
    row, with null flags so that nulls in different columns hash apart.

    Equal multisets of rows give equal fingerprints regardless of order or
    partitioning; it costs one partially aggregated pass.
    """
    parts = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    h = F.xxhash64(*parts).cast("decimal(38,0)")
    return df.groupBy().agg(F.count(F.lit(1)).alias("rows"),
                            F.coalesce(F.sum(h), F.lit(0)).cast("decimal(38,0)").alias("fingerprint"))


def export_tables(tables: Mapping[str, DataFrame], export_dir: str) -> DataFrame:
    """Export each table as a headed CSV folder, read it back with the table's types and
    return (table_name, row_count) of what was read back.

    Raises when a read-back table differs from its source, compared by
    :func:`table_fingerprint` on both sides.
    """
    spark = next(iter(tables.values())).sparkSession
    run_concurrently({name: (lambda name=name, df=df: export_csv(df, f"{export_dir}/{name}"))
                      for name, df in tables.items()})
    back: dict[str, DataFrame] = {}
    checks = []
    for name, df in tables.items():
        back[name] = read_csv_export(spark, f"{export_dir}/{name}", df.schema)
        checks.append(table_fingerprint(df).select(F.lit(name).alias("table_name"), F.lit("source").alias("side"), "*"))
        checks.append(table_fingerprint(back[name]).select(F.lit(name).alias("table_name"),
                                                           F.lit("export").alias("side"), "*"))
    combined = checks[0]
    for c in checks[1:]:
        combined = combined.unionByName(c)
    # One small row per table and side.
    rows = combined.collect()
    seen: dict[str, dict[str, tuple]] = {}
    for r in rows:
        seen.setdefault(r["table_name"], {})[r["side"]] = (r["rows"], r["fingerprint"])
    mismatched = sorted(n for n, sides in seen.items() if sides.get("source") != sides.get("export"))
    if mismatched:
        raise ValueError(f"CSV exports do not read back equal: {mismatched}")
    return spark.createDataFrame([(n, seen[n]["export"][0]) for n in tables], "table_name string, row_count bigint")


def write_quality_report(report: DataFrame, path: str) -> None:
    """Write the report as one text file of 'label: value' lines in check order."""
    write_text_report(report, path, "check_id", quality.report_line(report))


def build_warehouse(spark: SparkSession, source_dir: str, out_dir: str, as_of: dt.datetime,
                    main_campaign: str = MAIN_CAMPAIGN) -> DataFrame:
    """Full refresh: read the seven raw extracts, clean all of them, store the six final
    tables, export them as CSV, report campaign ids that the calendar repeats, run the checks
    and write the quality report.

    Returns (table_name, row_count) of the stored tables.
    """
    wh = Warehouse.from_directory(spark, source_dir, as_of, main_campaign=main_campaign)
    # Accounts and cards have no consumer among the final tables; they are cleaned
    # and stored beside them so their checks can run.
    run_concurrently({name: (lambda name=name: materialize_table(getattr(wh, name), f"{out_dir}/{name}"))
                      for name in ("stg_accounts", "stg_cards")})
    stored = store_final_tables(wh, out_dir)
    report_repeated_campaigns(stored["dim_campaign"], f"{out_dir}/repeated_campaigns")
    export_tables(stored, f"{out_dir}/exports")
    report = quality.quality_report(stored["dim_customer"], stored["fact_transaction"],
                                    stored["fact_campaign_event"], as_of)
    write_quality_report(report, f"{out_dir}/quality_report")
    return _count_tables(spark, stored)


def campaign_customer_report(spark: SparkSession, source_dir: str, out_dir: str, campaign: str,
                             as_of: dt.datetime) -> DataFrame:
    """Run every model over a folder of extracts and report one campaign's customers.

    All seven extracts are cleaned and the dimensions, facts and conversion marts stored
    under ``out_dir``. The report is the campaign's part of the corrected mart, each
    customer with region, city and risk segment (null when missing from the dimension).
    Under a repeated campaign id a purchase in any of its periods counts once.
    """
    wh = Warehouse.from_directory(spark, source_dir, as_of, main_campaign=campaign)
    run_concurrently({name: (lambda name=name: materialize_table(getattr(wh, name), f"{out_dir}/{name}"))
                      for name in ("stg_accounts", "stg_cards")})
    stored = store_final_tables(wh, out_dir)
    corrected = materialize_table(
        marts.campaign_conversion_corrected(stored["fact_campaign_event"], stored["fact_transaction"],
                                            stored["dim_campaign"], as_of, wh.installments),
        f"{out_dir}/campaign_conversion_corrected")
    profile = stored["dim_customer"].select("customer_id", "region", "city", "risk_segment")
    return (corrected.filter(F.col("campaign_id") == campaign).join(profile, "customer_id", "left")
            .select("customer_id", "region", "city", "risk_segment", "is_interacted", "is_converted",
                    "total_3csi_amount", "total_3csi_transactions", "avg_ticket_3csi"))
