"""Streaming readers of raw extracts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campaignlens.settings import LOAD_TS, RAW_COLUMNS
from campaignlens.sources.raw import apply_null_tokens


PARTS = "spark.sql.shuffle.partitions"
_STATE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def extract_schema(table: str) -> T.StructType:
    """The fixed schema of a landed extract: every business column as text, plus load_ts."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]]
    return T.StructType(fields + [T.StructField(LOAD_TS, T.TimestampNTZType(), True)])


def extract_stream(spark: SparkSession, path: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of Parquet extract files as a stream, oldest file first, with the
    null-token rule applied. ``files_per_batch`` bounds each micro-batch."""
    stream = (spark.readStream.schema(extract_schema(table))
              .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", False)
              .parquet(path))
    return apply_null_tokens(stream, RAW_COLUMNS[table])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so seen keys need not fit into the executors' heaps.

    Every micro-batch commits each part of the state, so there are no more parts than cores.
    """
    parts = min(int(spark.conf.get(PARTS)), spark.sparkContext.defaultParallelism)
    wanted = DISK_STATE | {PARTS: str(parts)}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_to_end(writer, checkpoint: str, stop_after_batches: int | None = None, keyed_state: bool = True) -> None:
    """Start a ``foreachBatch`` writer, process everything available, and stop.

    ``keyed_state`` is for queries that aggregate or match rows across micro-batches. With ``stop_after_batches`` the query is stopped after that many micro-batches
    (used to stop and resume from the same checkpoint).
    """
    trigger = {"availableNow": True} if stop_after_batches is None else {"processingTime": "0 seconds"}
    with state_on_disk(writer._spark) if keyed_state else nullcontext():
        query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if stop_after_batches is None:
        query.awaitTermination()
        return
    try:
        while True:
            progress = query.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after_batches or not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
