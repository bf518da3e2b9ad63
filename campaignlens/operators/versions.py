"""A stored log of row versions that answers "the newest version of every key"."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens.operators.cleaning import keep_latest
from campaignlens.sources.tables import fresh_path, materialize_table, read_if_stored

COMMIT_SCHEMA = "batch_id long, folder string, compacted boolean, batches long"


class VersionLog:
    """Newest version per key over numbered batches, stored as one delta per batch.

    A batch writes only its own newest versions, to ``root/deltas/<batch>``, and
    then a commit record. Only committed folders are ever read, so a batch that
    stopped midway is written again. Once the last ``compact_every`` folders hold
    equally many batches, their newest versions are stored together in
    ``root/compacted/<batch>``. So a snapshot, the newest version per key over the
    folders that hold all batches, reads few of them, and a version is stored again
    only when ``compact_every`` times as many batches are merged, not at every merge.
    Older folders stay, so earlier snapshots remain readable. Batches must arrive in
    order; the last one may be repeated.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order_col: str, schema: T.StructType,
                 compact_every: int = 50):
        self.spark, self.root, self.key, self.order_col = spark, root, key, order_col
        self.schema, self.compact_every = schema, max(compact_every, 2)
        stored = read_if_stored(spark, f"{root}/commits", COMMIT_SCHEMA)
        # One small record per batch.
        records = [] if stored is None else stored.collect()
        self._deltas = {r["batch_id"]: r["folder"] for r in records if not r["compacted"]}
        # By last batch: the folder and how many batches it holds (None: all up to that one).
        self._compacted = {r["batch_id"]: (r["folder"], r["batches"]) for r in records if r["compacted"]}

    @property
    def last_batch(self) -> int | None:
        """The newest committed batch."""
        return max(self._deltas, default=None)

    def append(self, batch_id: int, versions: DataFrame) -> None:
        """Store and commit a batch of versions; a repeated batch replaces itself."""
        self._commit({batch_id: self._write(batch_id, versions, "deltas")})

    def append_all(self, batches: Mapping[int, DataFrame], writers: int = 8) -> None:
        """Append batches in order. Up to ``writers`` of them are written side by side, as a
        small batch leaves cores idle; each is committed once all before it are written, and
        those that are ready by then are committed together."""
        pool = ThreadPoolExecutor(writers)
        try:
            written = {batch_id: pool.submit(self._write, batch_id, versions, "deltas")
                       for batch_id, versions in batches.items()}
            while written:
                ready = {}
                for batch_id, folder in list(written.items()):
                    if ready and (not folder.done() or folder.exception()):
                        break
                    ready[batch_id] = folder.result()
                    del written[batch_id]
                self._commit(ready)
        finally:
            pool.shutdown(cancel_futures=True)

    def _commit(self, folders: Mapping[int, str]) -> None:
        self._record([(batch_id, folder, False, 1) for batch_id, folder in folders.items()])
        for batch_id, folder in folders.items():
            self._deltas[batch_id] = folder
            self._compacted.pop(batch_id, None)
            self._merge(batch_id)

    def _merge(self, batch_id: int) -> None:
        """Store the newest folders, up to that of ``batch_id``, as one if they are due."""
        sources, others = self._sources(), self.compact_every - 1
        # The last ``merged`` folders hold ``batches`` batches.
        merged = batches = 1
        while [size for _, size in sources[:-merged]][-others:] == [batches] * others:
            merged, batches = merged + others, batches * self.compact_every
        if merged > 1:
            whole = self._write(batch_id, self._read(sources[-merged:]), "compacted")
            self._record([(batch_id, whole, True, batches)])
            self._compacted[batch_id] = whole, batches

    def snapshot(self, before: int | None = None) -> DataFrame:
        """The newest version per key over all batches, or over those before ``before``."""
        sources = self._sources(before)
        rows = self._read(sources)
        return rows if len(sources) == 1 else keep_latest(rows, [self.key], self.order_col)

    def change(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The newest versions of the keys in a batch: with the batch, and before it."""
        new = self._read([(self._deltas[batch_id], 1)])
        sources = self._sources(before=batch_id)
        if not sources:
            return new, self._read([])
        # Most keys are new, so only keys are compared with everything stored so far. A new version
        # often follows soon after the old one, so few folders hold the others and are read whole.
        store = lambda df: materialize_table(df, fresh_path(self.spark, "versions"))
        folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 2).alias("_folder")
        again = store(self._read(sources).select(self.key, folder).join(new.select(self.key), self.key))
        held = {r["_folder"] for r in again.select("_folder").distinct().collect()}
        if not held:
            return new, self._read([])
        stored = self._read([source for source in sources if source[0] in held])
        old = store(keep_latest(stored.join(again, self.key, "left_semi"), [self.key], self.order_col))
        return keep_latest(new.unionByName(old), [self.key], self.order_col), old

    def _sources(self, before: int | None = None) -> list[tuple[str, int]]:
        """The fewest folders that hold all batches, or those before ``before``, oldest first,
        each with its number of batches."""
        # Copied first: another stream's thread may read while this one appends.
        compacted, deltas = dict(self._compacted), dict(self._deltas)
        left, found = sorted(batch for batch in deltas if before is None or batch < before), []
        while left:
            folder, batches = compacted.get(left[-1], (deltas[left[-1]], 1))
            found.append((folder, batches or len(left)))
            del left[-found[-1][1]:]
        return found[::-1]

    def _read(self, sources: list[tuple[str, int]]) -> DataFrame:
        if not sources:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}" for folder, _ in sources])

    def _write(self, batch_id: int, versions: DataFrame, kind: str) -> str:
        folder = f"{kind}/{batch_id}"
        newest = keep_latest(versions, [self.key], self.order_col)
        newest.write.mode("overwrite").parquet(f"{self.root}/{folder}")
        return folder

    def _record(self, commits: list[tuple[int, str, bool, int]]) -> None:
        rows = F.array(*[F.struct(*map(F.lit, commit)) for commit in commits])
        named = self.spark.range(0, 1, 1, 1).select(F.inline(rows)).toDF("batch_id", "folder", "compacted", "batches")
        record = named.withColumns({c: F.col(c).cast("long") for c in ("batch_id", "batches")})
        record.write.mode("append").parquet(f"{self.root}/commits")
