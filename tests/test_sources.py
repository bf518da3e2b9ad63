"""Readers and writers: CSV extracts, missing sources, exports and the day layout."""

from __future__ import annotations

import datetime as dt
import logging
import os
import tempfile

from pyspark.sql import functions as F

from campaignlens.plans.warehouse import export_tables, table_fingerprint
from campaignlens.sources.raw import load_raw_sources, read_raw_csv, source_row_counts
from campaignlens.sources.tables import CSV_FILE_ROWS, export_csv, read_csv_export, write_partitioned


def test_read_raw_csv_binds_by_header_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "raw_merchants.csv")
    with open(path, "w", encoding="utf-8") as f:  # a made-up extract with reordered columns
        f.write('merchant_name,merchant_id,merchant_category,city,region\n'
                '"Café ""La Esquina"", Ltda",M1,FOOD, Santiago ,RM\n'
                'NA,M2,,null,N/A\n')
    rows = {r.merchant_id: r for r in read_raw_csv(spark, path, "raw_merchants").collect()}
    assert rows["M1"].merchant_name == 'Café "La Esquina", Ltda' and rows["M1"].city == " Santiago "
    assert rows["M2"].merchant_name is None and rows["M2"].merchant_category is None and rows["M2"].region is None


def test_missing_source_is_skipped_with_a_warning(spark, small_dir, caplog):
    folder = tempfile.mkdtemp(prefix="sources-")
    spark.read.parquet(f"{small_dir}/raw_customers.parquet").write.parquet(f"{folder}/raw_customers.parquet")
    with caplog.at_level(logging.WARNING):
        loaded = load_raw_sources(spark, folder)
    assert list(loaded) == ["raw_customers"]
    assert "raw_transactions" in caplog.text
    counts = {r.source: r.row_count for r in source_row_counts(spark, loaded).collect()}
    assert counts == {"raw_customers": loaded["raw_customers"].count()}


def test_csv_export_round_trip(spark):
    # Made-up values that are hard for CSV: separators, quotes, spaces, nulls, decimals, timestamps.
    df = spark.createDataFrame(
        [("a,b", ' "q" ', dt.datetime(2026, 1, 2, 3, 4, 5), dt.date(2026, 1, 2), 1.5),
         (None, "  lead", None, None, None)],
        "s string, t string, ts timestamp_ntz, d date, x double").withColumn("amount", F.lit("12.345").cast("decimal(18,3)"))
    out = tempfile.mkdtemp(prefix="export-")
    counts = export_tables({"t1": df}, out).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("t1", 2)]
    back = read_csv_export(spark, f"{out}/t1", df.schema)
    assert table_fingerprint(df).collect() == table_fingerprint(back).collect()
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_partitioned_layout_prunes_by_day(spark):
    df = spark.createDataFrame(
        [("T1", "C2", "M1", dt.datetime(2026, 1, 1, 10)), ("T2", "C1", "M1", dt.datetime(2026, 1, 1, 11)),
         ("T3", "C1", "M2", dt.datetime(2026, 1, 2, 9)), ("T4", "C1", "M2", None)],
        "transaction_id string, customer_id string, merchant_id string, transaction_date timestamp_ntz")
    path = tempfile.mkdtemp(prefix="layout-") + "/t"
    stored = write_partitioned(df, path, "transaction_date", "transaction_day", ["customer_id", "merchant_id"])
    assert stored.count() == 4 and stored.schema["transaction_day"].dataType.simpleString() == "date"
    folders = sorted(x for x in os.listdir(path) if x.startswith("transaction_day="))
    assert folders == ["transaction_day=2026-01-01", "transaction_day=2026-01-02",
                       "transaction_day=__HIVE_DEFAULT_PARTITION__"]
    day = stored.filter(F.col("transaction_day") == dt.date(2026, 1, 1))
    assert "PartitionFilters: [isnotnull(transaction_day" in day._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.transaction_id for r in day.collect()) == ["T1", "T2"]
    # Rows inside a day are ordered by customer, then merchant.
    first_day = spark.read.parquet(f"{path}/transaction_day=2026-01-01").collect()
    assert [r.customer_id for r in first_day] == ["C1", "C2"]


def test_quality_report_text_file(spark, small_dir):
    from campaignlens.plans.warehouse import Warehouse, write_quality_report
    wh = Warehouse.from_directory(spark, small_dir, dt.datetime(2026, 7, 1))
    report = wh.quality_report
    path = tempfile.mkdtemp(prefix="report-") + "/quality_report"
    write_quality_report(report, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    expected = [f"{r.check_name}: {r.violations}" for r in report.orderBy("check_id").collect()]
    assert lines == expected and len(lines) == 7


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, value, master):
        self.conf, self.sparkContext = _Conf(value), _Context(master)


def test_work_dir_follows_the_session_setting():
    import pytest as _pytest

    from campaignlens.sources.tables import fresh_path, work_dir
    assert work_dir(_Session("hdfs://shared/ckpt/", "yarn")) == "hdfs://shared/ckpt"
    assert fresh_path(_Session("hdfs://shared/ckpt", "yarn"), "x").startswith("hdfs://shared/ckpt/campaignlens/x-")
    local = _Session(None, "local[2]")
    base = work_dir(local)
    assert os.path.isdir(base) and local.sparkContext.getCheckpointDir() == base
    with _pytest.raises(RuntimeError):
        work_dir(_Session(None, "yarn"))


def test_large_csv_extract_is_read_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "raw_merchants.csv"), "w", encoding="utf-8") as file:
        file.write("merchant_id,merchant_name,merchant_category,region,city\n")
        file.writelines(f"M{i},Shop {i},NA,RM,Santiago\n" for i in range(50_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        whole, split = (load_raw_sources(spark, folder, ["raw_merchants"], multi_line=m)["raw_merchants"] for m in (True, False))
        tasks = lambda df: df.select(F.spark_partition_id()).distinct().count()
        assert tasks(whole) == 1 and tasks(split) > 5
        assert split.count() == 50_000 and split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_exports_are_read_back_by_many_tasks(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("text")).coalesce(1)
    out = tempfile.mkdtemp(prefix="export-")
    export_csv(df, f"{out}/t", file_rows=3)
    assert len([x for x in os.listdir(f"{out}/t") if x.startswith("part-")]) == 4
    assert sorted(r.text for r in read_csv_export(spark, f"{out}/t", df.schema).collect()) == [str(i) for i in range(10)]


def test_large_tables_are_exported_and_checked_in_several_files(spark):
    out = tempfile.mkdtemp(prefix="export-")
    table = spark.range(0, CSV_FILE_ROWS + 1, 1, 1)
    assert [tuple(r) for r in export_tables({"t": table}, out).collect()] == [("t", CSV_FILE_ROWS + 1)]
    assert len([x for x in os.listdir(f"{out}/t") if x.startswith("part-")]) == 2
