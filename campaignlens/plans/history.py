"""Customer history (type 2) and incremental maintenance of the transaction fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignlens.functions.parsing import parse_timestamp
from campaignlens.operators.cleaning import keep_latest, with_neighbours
from campaignlens.operators.versions import VersionLog
from campaignlens.plans import marts
from campaignlens.plans.staging import _transaction_columns, transaction_keys_ok, transaction_valid
from campaignlens.settings import LOAD_TS, RAW_COLUMNS
from campaignlens.sources.tables import materialize_partitions

# Load day of the rows that carry no load time: before every real one.
UNKNOWN_LOAD_DAY = dt.date(1900, 1, 1)


def customer_history_scd2(raw_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Type 2 history of each known customer's risk segment and region.

    Versions are the raw rows of customers present in ``customers`` with a
    parseable ``created_at``. Versions with the same time collapse to the one
    whose other raw columns are smallest; consecutive versions with equal
    (segment, region) merge. ``valid_to`` is the next interval's start, exclusive.
    """
    raw_cols = list(RAW_COLUMNS["raw_customers"])
    known = customers.select("customer_id")
    versions = (raw_customers.join(known, "customer_id", "left_semi")
                .withColumn("valid_from", parse_timestamp("created_at"))
                .filter(F.col("valid_from").isNotNull()))
    others = [c for c in raw_cols if c not in ("customer_id", "created_at")] + ["created_at"]
    one_per_time = keep_latest(versions, ["customer_id", "valid_from"], others[0], descending=False,
                               tie_cols=others[1:])
    v = one_per_time.select("customer_id", "valid_from", F.lower("risk_segment").alias("risk_segment"), "region")
    # Neighbouring versions come from a range-partitioned ordered scan, so a
    # customer with very many versions is not gathered into one window group.
    n = with_neighbours(v, "customer_id", "valid_from", ["risk_segment", "region"])
    prev = F.col("_prev")
    starts = n.filter(prev.isNull() | ~(F.col("risk_segment").eqNullSafe(prev.getField("risk_segment"))
                                         & F.col("region").eqNullSafe(prev.getField("region"))))
    closed = with_neighbours(starts.drop("_prev", "_next"), "customer_id", "valid_from", [])
    valid_to = F.col("_next").getField("valid_from")
    return closed.select("customer_id", "valid_from", valid_to.alias("valid_to"), "risk_segment", "region",
                         valid_to.isNull().alias("is_current"))


def fact_from_state(state: DataFrame, customers: DataFrame, merchants: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """The transaction fact implied by a newest-version state: validate, then build the fact."""
    return marts.fact_transaction(state.filter(transaction_valid(as_of)), customers, merchants)


def stage_load_batches(raw_transactions: DataFrame, path: str) -> DataFrame:
    """Land the key-filtered, typed versions partitioned by load day (one folder per batch).

    This is the form in which a daily extract arrives; each batch is then read
    with partition pruning instead of scanning the whole extract. Rows without a
    load time count as loaded on ``UNKNOWN_LOAD_DAY``. Rebalancing gathers small
    days in few files and splits a large day over several tasks.
    """
    load_day = F.coalesce(F.to_date(LOAD_TS), F.lit(UNKNOWN_LOAD_DAY))
    typed = raw_transactions.filter(transaction_keys_ok()).select(*_transaction_columns(), load_day.alias("load_day"))
    return materialize_partitions(typed.hint("rebalance", "load_day"), path, "load_day")


def incremental_upsert(spark: SparkSession, batches: DataFrame, customers: DataFrame,
                       merchants: DataFrame, root: str, as_of: dt.datetime,
                       stop_after: int | None = None, compact_every: int = 50) -> DataFrame:
    """Maintain the transaction fact by folding in one load day at a time.

    ``batches`` holds typed, key-filtered transaction versions with a
    ``load_day`` column (see :func:`stage_load_batches`). Each load day is one
    committed batch of a :class:`~campaignlens.operators.versions.VersionLog` under
    ``root``: it writes only the day's newest versions, never the whole state. A
    rerun resumes at the first day after the last committed one, so a day is
    never applied twice and a half-written day is written again. ``stop_after``
    ends the run after that many batches (to stop and resume).

    Validation is applied when the fact is read from a state, so a newest
    version that fails validation removes its transaction and never lets an
    older version back. Returns the fact of the last committed state, which
    equals the fact computed from all rows loaded so far;
    :func:`fact_on_load_day` returns that of an earlier day.
    """
    log = _transaction_log(spark, batches.drop("load_day").schema, root, compact_every)
    # One value per calendar day of loading.
    days = sorted(r[0] for r in batches.select("load_day").distinct().collect())
    pending = [day for day in days if log.last_batch is None or day.toordinal() > log.last_batch]
    log.append_all({day.toordinal(): batches.filter(F.col("load_day") == F.lit(day)).drop("load_day")
                    for day in pending[:stop_after]})
    return fact_from_state(log.snapshot(), customers, merchants, as_of)


def fact_on_load_day(spark: SparkSession, batches: DataFrame, customers: DataFrame, merchants: DataFrame,
                     root: str, as_of: dt.datetime, day: dt.date) -> DataFrame:
    """The fact as :func:`incremental_upsert` published it after load day ``day``."""
    log = _transaction_log(spark, batches.drop("load_day").schema, root)
    return fact_from_state(log.snapshot(before=day.toordinal() + 1), customers, merchants, as_of)


def _transaction_log(spark: SparkSession, schema: StructType, root: str, compact_every: int = 50) -> VersionLog:
    return VersionLog(spark, f"{root}/versions", "transaction_id", "transaction_date", schema, compact_every)
