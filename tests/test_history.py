"""Customer history intervals and the day-by-day incremental fact (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campaignlens.operators.versions import VersionLog
from campaignlens.plans import history, marts, staging
from campaignlens.sources.raw import read_raw_table
from tests.helpers import raw

AS_OF = dt.datetime(2026, 7, 1)


def test_scd2_intervals(spark, small_dir):
    rc = read_raw_table(spark, f"{small_dir}/raw_customers.parquet", "raw_customers")
    h = history.customer_history_scd2(rc, staging.stg_customers(rc, AS_OF))
    rows = h.orderBy("customer_id", "valid_from").collect()
    by_customer: dict[str, list] = {}
    for r in rows:
        by_customer.setdefault(r.customer_id, []).append(r)
    for rs in by_customer.values():
        assert sum(r.is_current for r in rs) == 1
        for a, b in zip(rs, rs[1:]):
            assert a.valid_to == b.valid_from and a.valid_from < b.valid_from
            assert (a.risk_segment, a.region) != (b.risk_segment, b.region)


def test_scd2_collapses_equal_times_and_merges_unchanged(spark):
    rows = [dict(customer_id="A", created_at="2020-01-01 00:00:00", birth_date="1990-01-01", risk_segment="low", region="RM"),
            dict(customer_id="A", created_at="2021-01-01 00:00:00", birth_date="1990-01-01", risk_segment="LOW", region="RM"),
            dict(customer_id="A", created_at="2022-01-01 00:00:00", birth_date="1990-01-01", risk_segment="high", region="RM"),
            dict(customer_id="A", created_at="2022-01-01 00:00:00", birth_date="1991-01-01", risk_segment="low", region="RM")]
    rc = raw(spark, "raw_customers", rows)
    got = [(r.valid_from.year, r.valid_to.year if r.valid_to else None, r.risk_segment)
           for r in history.customer_history_scd2(rc, staging.stg_customers(rc, AS_OF)).orderBy("valid_from").collect()]
    assert got == [(2020, 2022, "low"), (2022, None, "high")]


def test_incremental_upsert_equals_rebuild_after_stop_and_resume(spark):
    base = dict(customer_id="C", card_id="K", merchant_id="M", amount="10", currency="CLP", installments="1",
                transaction_status="approved", transaction_type="purchase")
    d = dt.datetime
    rows = [  # made-up versions arriving over four load days
        dict(base, transaction_id="T1", transaction_date="2026-01-01 10:00:00", load_ts=d(2026, 1, 1, 12)),
        dict(base, transaction_id="T2", transaction_date="2026-01-01 11:00:00", load_ts=d(2026, 1, 1, 13)),
        dict(base, transaction_id="T1", transaction_date="2026-01-02 10:00:00", amount="20", load_ts=d(2026, 1, 2, 9)),
        dict(base, transaction_id="T2", transaction_date="2026-01-03 10:00:00", transaction_status="bogus",
             load_ts=d(2026, 1, 3, 9)),
        dict(base, transaction_id="T3", transaction_date="2026-01-03 10:00:00", load_ts=d(2026, 1, 4, 9)),
        dict(base, transaction_id="T1", transaction_date="2025-12-31 10:00:00", amount="99", load_ts=d(2026, 1, 4, 9)),
    ]
    r = raw(spark, "raw_transactions", rows, load_ts=True)
    customers = spark.createDataFrame([], "customer_id string, risk_segment string")
    merchants = spark.createDataFrame([], "merchant_id string, merchant_category string")
    root = tempfile.mkdtemp(prefix="incremental-")
    batches = history.stage_load_batches(r, os.path.join(root, "incoming"))
    run = lambda **kw: history.incremental_upsert(spark, batches, customers, merchants, root, AS_OF,
                                                  compact_every=2, **kw)
    run(stop_after=2)
    # A day that stopped while it was written: files, but no commit record.
    half = batches.drop("load_day").limit(1).withColumn("transaction_id", F.lit("HALF"))
    half.write.parquet(os.path.join(root, "versions", "deltas", str(dt.date(2026, 1, 3).toordinal())))
    out = run()
    deltas = [spark.read.parquet(os.path.join(root, "versions", "deltas", str(dt.date(2026, 1, day).toordinal()))).count()
              for day in (1, 2, 3, 4)]
    assert deltas == [2, 1, 1, 2]
    second = history.fact_on_load_day(spark, batches, customers, merchants, root, AS_OF, dt.date(2026, 1, 2))
    assert sorted((x.transaction_id, int(x.amount)) for x in second.collect()) == [("T1", 20), ("T2", 10)]
    rebuild = marts.fact_transaction(staging.stg_transactions(r.drop("load_ts"), AS_OF), customers, merchants)
    assert out.exceptAll(rebuild).count() == 0 and rebuild.exceptAll(out).count() == 0
    assert sorted(x.transaction_id for x in out.collect()) == ["T1", "T3"]
    assert out.filter(F.col("transaction_id") == "T1").collect()[0].amount == 20


def test_incremental_upsert_without_rows_or_load_times(spark):
    row = dict(customer_id="C", card_id="K", merchant_id="M", transaction_id="T1", amount="10", installments="1",
               transaction_date="2026-01-01 10:00:00", transaction_status="approved", transaction_type="purchase")
    customers = spark.createDataFrame([], "customer_id string, risk_segment string")
    merchants = spark.createDataFrame([], "merchant_id string, merchant_category string")
    for rows in ([], [row]):
        root = tempfile.mkdtemp(prefix="incremental-")
        batches = history.stage_load_batches(raw(spark, "raw_transactions", rows, load_ts=True), f"{root}/incoming")
        assert history.incremental_upsert(spark, batches, customers, merchants, root, AS_OF).count() == len(rows)


def test_batches_written_side_by_side_are_committed_in_order(spark):
    """A batch that fails stops those after it, and a later log goes on from there."""
    schema, root = "id string, at int, text string", tempfile.mkdtemp(prefix="versions-")
    rows = lambda *found: spark.createDataFrame(found, schema)
    log = lambda: VersionLog(spark, root, "id", "at", rows().schema, compact_every=2)
    bad = rows(("c", 1, "x")).withColumn("text", F.raise_error(F.lit("made to fail")).cast("string"))
    batches = {1: rows(("a", 1, "x"), ("b", 1, "x")), 2: rows(("a", 2, "y")), 3: bad, 4: rows(("b", 2, "z"))}
    with pytest.raises(Exception, match="made to fail"):
        log().append_all(batches)
    assert log().last_batch == 2
    again = log()
    again.append_all({3: rows(("c", 1, "w")), 4: batches[4]})
    assert sorted(map(tuple, log().snapshot().collect())) == [("a", 2, "y"), ("b", 2, "z"), ("c", 1, "w")]


def test_change_of_a_batch_holds_its_keys_before_and_after(spark):
    schema, root = "id string, at int, text string", tempfile.mkdtemp(prefix="versions-")
    rows = lambda *found: spark.createDataFrame(found, schema)
    log = VersionLog(spark, root, "id", "at", rows().schema)
    log.append_all({1: rows(("a", 1, "x"), ("b", 5, "x"), ("d", 1, "x")),
                    2: rows(("a", 2, "y"), ("b", 4, "late"), ("c", 1, "new"))})
    now, before = (sorted(map(tuple, side.collect())) for side in log.change(2))
    assert before == [("a", 1, "x"), ("b", 5, "x")]
    assert now == [("a", 2, "y"), ("b", 5, "x"), ("c", 1, "new")]
    assert log.change(1)[1].count() == 0


def test_a_merge_leaves_merged_batches_alone(spark):
    """Nine made-up batches in threes: a merge stores three of them, and only every third merge stores all."""
    schema, root = "id string, at int, text string", tempfile.mkdtemp(prefix="versions-")
    rows = lambda *found: spark.createDataFrame(found, schema)
    log = lambda: VersionLog(spark, root, "id", "at", rows().schema, compact_every=3)
    batches = {n: rows((f"k{n}", n, "new"), ("hot", n % 5 or None, f"t{n}")) for n in range(1, 10)}
    log().append_all({n: batches[n] for n in range(1, 6)})
    log().append_all({n: batches[n] for n in range(6, 10)})
    stored = {n: spark.read.parquet(f"{root}/compacted/{n}").count() for n in sorted(map(int, os.listdir(f"{root}/compacted")))}
    assert stored == {3: 4, 6: 4, 9: 10}
    newest = {1: "t1", 2: "t2", 3: "t3", 4: "t4", 5: "t4", 6: "t4", 7: "t4", 8: "t4", 9: "t4"}
    again = log()
    for n, text in newest.items():
        found = {r.id: r.text for r in again.snapshot(before=n + 1).collect()}
        assert found == {f"k{i}": "new" for i in range(1, n + 1)} | {"hot": text}


def test_a_log_whose_merges_hold_all_earlier_batches_goes_on(spark):
    """Commit records without a number of batches come from logs that stored the whole state at each merge."""
    schema, root = "id string, at int, text string", tempfile.mkdtemp(prefix="versions-")
    rows = lambda *found: spark.createDataFrame(found, schema)
    whole = rows(("a", 2, "y"), ("b", 1, "x"))
    for folder in ("deltas/1", "deltas/2", "compacted/2"):
        (whole if folder == "compacted/2" else whole.limit(0)).write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(1, "deltas/1", False), (2, "deltas/2", False), (2, "compacted/2", True)],
                          "batch_id long, folder string, compacted boolean").write.parquet(f"{root}/commits")
    log = VersionLog(spark, root, "id", "at", whole.schema, compact_every=2)
    log.append_all({3: rows(("a", 1, "late")), 4: rows(("b", 3, "z"))})
    assert sorted(map(tuple, log.snapshot().collect())) == [("a", 2, "y"), ("b", 3, "z")]


def test_batches_that_are_ready_are_committed_together(spark):
    """Every batch has its own commit record, but a record written by itself costs a job."""
    schema, root = "id string, at int, text string", tempfile.mkdtemp(prefix="versions-")
    rows = spark.createDataFrame([("a", 1, "x")], schema)
    log = VersionLog(spark, root, "id", "at", rows.schema)
    log._commit({n: log._write(n, rows, "deltas") for n in (1, 2, 3)})
    commits = spark.read.parquet(f"{root}/commits")
    assert sorted(r.batch_id for r in commits.collect()) == [1, 2, 3] and len(commits.inputFiles()) == 1
    assert VersionLog(spark, root, "id", "at", rows.schema).last_batch == 3


def test_change_reads_only_folders_that_hold_returning_keys(spark):
    schema, root = "id string, at int, text string", tempfile.mkdtemp(prefix="versions-")
    rows = lambda *found: spark.createDataFrame(found, schema)
    log, whole, read = VersionLog(spark, root, "id", "at", rows().schema, compact_every=2), [], VersionLog._read
    log.append_all({1: rows(("a", 1, "x"), ("b", 1, None)), 2: rows(("b", 2, "y")), 3: rows(("c", None, "x")),
                    4: rows(("c", None, "w"), ("d", 1, "x")), 5: rows(("e", 1, "x")), 6: rows(("e", 0, "late"), ("a", 3, "z"))})
    log._read = lambda sources: whole.append([folder for folder, _ in sources]) or read(log, sources)
    for batch, folders, now, before in (
            (4, ["deltas/3"], [("c", None, "w"), ("d", 1, "x")], [("c", None, "x")]),
            (5, [], [("e", 1, "x")], []),
            (6, ["compacted/4", "deltas/5"], [("a", 3, "z"), ("e", 1, "x")], [("a", 1, "x"), ("e", 1, "x")])):
        assert [sorted(map(tuple, side.collect())) for side in log.change(batch)] == [now, before]
        assert whole[-1] == folders
