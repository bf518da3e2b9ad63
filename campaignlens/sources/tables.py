"""Stored tables, partitioned layouts, CSV exports and the text quality report.

Every writer replaces its target entirely and hands back the table as read from
storage, so callers continue from the stored copy (lineage ends at the write).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Rows of a CSV file. Values may hold line breaks, so one task reads a whole file.
CSV_FILE_ROWS = 250_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and scratch tables: ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage; in local mode a missing
    setting falls back to a fresh local folder, which also becomes the
    checkpoint directory so that ``checkpoint()`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        base = sc.getCheckpointDir()
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
            import tempfile
            base = tempfile.mkdtemp(prefix="campaignlens-")
            sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{work_dir(spark)}/campaignlens/{name}-{uuid.uuid4().hex}"


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_partitions(df: DataFrame, path: str, *folders: str) -> DataFrame:
    """Replace the Parquet table at ``path``, one folder per value of ``folders``, and return it."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(path)
    # A declared schema keeps the folder columns' types, also in an empty table.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure to read is raised: a storage error is not an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_partitioned(df: DataFrame, path: str, ts_col: str, day_col: str,
                      cluster_cols: list[str], unique_col: str | None = None) -> DataFrame:
    """Store ``df`` with one folder per calendar day of ``ts_col``, rows ordered by
    ``cluster_cols`` inside each day, replacing the whole table.

    Rows are range-partitioned on (day, cluster columns, ``unique_col``) so that
    each task writes few day folders, and a busy day, or even one busy
    (customer, merchant) pair, is spread over several tasks instead of one.
    """
    spark = df.sparkSession
    with_day = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    keys = [day_col, *cluster_cols] + ([unique_col] if unique_col else [])
    ordered = (with_day.repartitionByRange(*[F.col(c) for c in keys])
               .sortWithinPartitions(*keys))
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day_col).parquet(path)
    stored = spark.read.parquet(path)
    # Partition discovery infers the day folder type; restore the declared type.
    return stored.withColumn(day_col, F.col(day_col).cast("date")).select(*with_day.columns)


def export_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Write a headed CSV folder that reads back to the same values.

    Nothing is trimmed, values with separators or quotes are quoted, nulls are
    written as empty fields. No file holds more than ``file_rows`` rows, so a large
    table is read back by many tasks.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", file_rows)
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with its table's types."""
    return (spark.read.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("dateFormat", "yyyy-MM-dd")
            .option("enforceSchema", False).option("multiLine", True)
            .schema(schema).csv(path))


def write_text_report(report: DataFrame, path: str, order_col: str, line: F.Column) -> None:
    """Write a small report as one UTF-8 text file of lines in ``order_col`` order.

    The report is a handful of rows (one per check), so one task writes it.
    """
    (report.select(order_col, line.alias("value")).coalesce(1)
     .sortWithinPartitions(order_col).select("value")
     .write.mode("overwrite").text(path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
