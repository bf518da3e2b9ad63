"""Raw extract readers.

Extracts land as Parquet tables (one per source, business columns as text) or as
headed CSV files. Either way every business column is read as text and the
null-token rule is applied before anything else, so downstream cleaning sees
one representation of "missing".
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens.settings import LOAD_TS, NULL_TOKENS, RAW_COLUMNS
from campaignlens.sources.tables import publish_view

log = logging.getLogger(__name__)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_null_tokens(df: DataFrame, columns: Iterable[str],
                      tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Replace null tokens by null in the given text columns; other columns pass through.

    Each column becomes one SQL ``CASE`` expression, so the whole projection is
    built in a single call instead of one call per column operation.
    """
    cols = set(columns)
    token_list = ", ".join(_sql_literal(t) for t in tokens)
    exprs = [f"CASE WHEN CAST(`{c}` AS STRING) IN ({token_list}) THEN NULL ELSE CAST(`{c}` AS STRING) END AS `{c}`"
             if c in cols else f"`{c}`" for c in df.columns]
    return df.selectExpr(*exprs)


def raw_schema(table: str, keep_load_ts: bool = False) -> T.StructType:
    """The declared schema of a raw extract: business columns as text (plus load_ts)."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]]
    if keep_load_ts:
        fields.append(T.StructField(LOAD_TS, T.TimestampNTZType(), True))
    return T.StructType(fields)


def select_raw(df: DataFrame, table: str, keep_load_ts: bool = False) -> DataFrame:
    """Project a raw extract to its business columns by name, null tokens applied.

    Extra or reordered source columns are harmless; a missing business column
    raises, since no later step could be right without it.
    """
    columns = list(RAW_COLUMNS[table])
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns {missing}")
    wanted = columns + ([LOAD_TS] if keep_load_ts and LOAD_TS in df.columns else [])
    return apply_null_tokens(df.select(*wanted), columns)


def read_raw_table(spark: SparkSession, path: str, table: str,
                   keep_load_ts: bool = False) -> DataFrame:
    """Read one Parquet extract with the null-token rule applied to its business columns.

    Columns are bound by name to the declared text schema, so no schema
    inference job runs and extra columns in the files are ignored.
    """
    df = spark.read.schema(raw_schema(table, keep_load_ts)).parquet(path)
    return select_raw(df, table, keep_load_ts)


def read_raw_csv(spark: SparkSession, path: str, table: str | None = None,
                 tokens: Iterable[str] = NULL_TOKENS, multi_line: bool = False,
                 keep_load_ts: bool = False) -> DataFrame:
    """Read a headed CSV extract with every column as text, then null its tokens.

    Columns are bound by header name, never by position; files of one extract whose
    headers differ fail the read. ``multi_line`` allows quoted line breaks but stops a
    file from being split across tasks.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("escape", '"').option("multiLine", multi_line).option("enforceSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    if table is not None:
        if keep_load_ts and LOAD_TS in df.columns:
            df = df.withColumn(LOAD_TS, F.col(LOAD_TS).try_cast("timestamp_ntz"))
        return select_raw(df, table, keep_load_ts)
    return apply_null_tokens(df, df.columns, tokens)


def read_extract(spark: SparkSession, source_dir: str, table: str, keep_load_ts: bool = False,
                 multi_line: bool = True) -> DataFrame:
    """Read ``<table>.parquet`` of a folder of extracts, or else ``<table>.csv``.

    CSV values may hold quoted line breaks, so one task reads each CSV file. If no value
    does, turn ``multi_line`` off: a large file is then split over many tasks.
    """
    path = f"{source_dir.rstrip('/')}/{table}"
    try:
        return read_raw_table(spark, f"{path}.parquet", table, keep_load_ts)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_raw_csv(spark, f"{path}.csv", table, multi_line=multi_line, keep_load_ts=keep_load_ts)


def load_raw_sources(spark: SparkSession, source_dir: str,
                     tables: Iterable[str] = tuple(RAW_COLUMNS),
                     keep_load_ts: bool = False, multi_line: bool = True) -> dict[str, DataFrame]:
    """Load the named raw extracts found in ``source_dir`` and register each as a temp view.

    A missing extract is skipped with a warning rather than failing the load. ``multi_line``
    is for CSV extracts, as in :func:`read_extract`.
    """
    loaded: dict[str, DataFrame] = {}
    for table in tables:
        try:
            df = read_extract(spark, source_dir, table, keep_load_ts, multi_line)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("raw source %s is missing in %s; skipped", table, source_dir)
            continue
        loaded[table] = publish_view(df, table)
    return loaded


def source_row_counts(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded source with its row count, all counted in a single job."""
    schema = "source string, row_count bigint"
    if not sources:
        return spark.createDataFrame([], schema)
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("source"), "row_count")
             for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
