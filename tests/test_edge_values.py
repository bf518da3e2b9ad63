"""Values and settings that once changed results: session zone, line breaks, overwrite mode, wide ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from campaignlens import jobs
from campaignlens.functions.parsing import parse_date, parse_rounded_int, parse_timestamp
from campaignlens.operators.cleaning import with_neighbours
from campaignlens.sources.tables import export_csv, read_csv_export, read_if_stored, write_partitioned


@pytest.mark.parametrize("name", ["stg_transactions", "top_merchants", "campaign_conversion_corrected",
                                  "merchant_daily_spend"])
def test_session_zone_does_not_matter(spark, small_dir, name):
    rows = {}
    for zone in ("UTC", "America/Santiago"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows[zone] = sorted(map(str, getattr(jobs, name)(spark, small_dir).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows["UTC"] == rows["America/Santiago"]


def test_trailing_line_break_is_not_a_value(spark):
    df = spark.createDataFrame([("2026-01-01\n", "3\n"), ("2026-01-01", "3")], "d string, n string")
    got = df.select(parse_date("d"), parse_timestamp("d"), parse_rounded_int("n")).collect()
    assert tuple(got[0]) == (None, None, None) and None not in tuple(got[1])


def test_line_breaks_survive_csv(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", "x"), ('q"\r\n', None)], "name string, other string")
    export_csv(df, f"{tmp_path}/csv")
    assert sorted(map(str, read_csv_export(spark, f"{tmp_path}/csv", df.schema).collect())) == \
        sorted(map(str, df.collect()))


def test_no_stale_day_in_dynamic_mode(spark, tmp_path):
    df = spark.sql("SELECT id, timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(id) AS ts FROM range(3)")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(df, f"{tmp_path}/t", "ts", "day", ["id"])
        assert write_partitioned(df.filter("id = 1"), f"{tmp_path}/t", "ts", "day", ["id"]).count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_neighbours_over_many_ranges(spark):
    df = spark.range(600_000).select((F.col("id") % 1000).cast("string").alias("k"), F.col("id").alias("t"),
                                     F.hash("id").alias("v"))
    got = with_neighbours(df, "k", "t", ["v"], partitions=64)
    w = Window.partitionBy("k").orderBy("t")
    wrong = got.withColumn("p", F.lag("v").over(w)).withColumn("n", F.lead("v").over(w)).filter(
        "not (p <=> _prev.v) or not (n <=> _next.v)")
    assert wrong.count() == 0


def test_only_missing_tables_are_empty(spark, tmp_path):
    assert read_if_stored(spark, f"{tmp_path}/none", "a int") is None
