"""Near-duplicate documents: DartMinHash signatures joined by bands, then compared exactly.

Similarity is the weighted Jaccard similarity of five-word runs, weighted by how
often a text repeats them. Equal texts count as one. Texts that agree in all
coordinates of a band share a bucket. First a bucket's most central text (the one
that meets most others over all its buckets) is compared with the rest, and later
rounds do the same for those that are still apart; that joins large groups of
copies without forming their pairs. Then every text outside the central text's
class is compared with all texts of its bucket that are not in its own class, so
no candidate is left out. That comparison is exact and happens where the bucket's
texts are; only links leave it, never candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from campaignlens.llm.bitmaps import broadcast_bitmap, may_hold
from campaignlens.llm.columns import pack, unpack
from campaignlens.llm.darts import COORDINATES, NO_DART, shingles, signatures
from campaignlens.llm.words import blocks, mix, send_small_batches
from campaignlens.operators.graph import connected_components
from campaignlens.sources.tables import fresh_path, materialize_table

#: Texts share a band with a probability of 99.7 % at a similarity of 0.8, and of 42 % at 0.6.
BANDS, BAND_ROWS = 32, 8
#: Pairs whose sketches promise less are not compared: three standard errors below the threshold.
SKETCH_MARGIN = 0.075
#: Bytes of text that are hashed at a time.
BLOCK_BYTES = 1 << 17
#: Texts of a bucket that are compared in one piece of work.
PART_TEXTS = 256
SIGNATURE = StructType([StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())])


@F.arrow_udf(SIGNATURE)
def signature_of(texts: pa.Array) -> pa.Array:
    """Column function: the band keys of each text and one byte of each coordinate; null without words."""
    bands, sketches, empty = [], [], []
    for block in blocks(texts, BLOCK_BYTES):
        n = len(block.bounds) - 1
        found = signatures(*shingles(block), n)
        empty.append(found[:, 0] == NO_DART)
        sketches.append((mix(found.copy()) & np.uint64(255)).astype(np.uint8))
        parts = found[:, :BANDS * BAND_ROWS].reshape(n, BANDS, BAND_ROWS)
        key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (n, 1))
        for i in range(BAND_ROWS):
            key = mix(key * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, i])
        bands.append(key.view(np.int64))
    join = lambda parts, shape, kind: np.concatenate(parts) if parts else np.zeros(shape, kind)
    gone = pa.array(join(empty, 0, bool))
    keys = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS,
                                    pa.array(join(bands, (0, BANDS), np.int64).ravel()))
    bytes_ = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(COORDINATES), len(texts), [None, pa.py_buffer(join(sketches, (0, COORDINATES), np.uint8).tobytes())])
    nothing = pa.scalar(None)
    return pa.StructArray.from_arrays(
        [pa.compute.if_else(gone, nothing.cast(keys.type), keys),
         pa.compute.if_else(gone, nothing.cast(pa.binary()), bytes_.cast(pa.binary()))], ["bands", "sketch"])


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)


def _estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    same = (a == b).mean(axis=-1)
    return (same - 1 / 256) / (1 - 1 / 256)


@F.arrow_udf(DoubleType())
def sketched_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column function: similarity as the sketches estimate it."""
    return pa.array(_estimate(_sketches(a), _sketches(b)))


def _elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every five-word run; a run's repeats differ, so common weight is a count of equal hashes."""
    found = []
    for block in blocks(texts, BLOCK_BYTES):
        rows, runs = shingles(block)
        order = np.lexsort((runs, rows))
        rows, runs = rows[order], runs[order]
        starts = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (runs[1:] != runs[:-1])][:len(rows)])
        repeat = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
        found.append((rows + block.first_row, mix(runs + repeat.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))))
    return tuple(np.concatenate(x) for x in zip(*found))


class _Hosts:
    """The texts of one part, found by their runs."""

    def __init__(self, rows: pa.Table):
        self.keys, self.classes = rows.column("key").to_numpy(), rows.column("component").to_numpy()
        at, elements = _elements(rows.column("text"))
        self.sizes = np.bincount(at, minlength=len(self.keys))
        order = np.argsort(elements)
        self.elements, self.at = elements[order], at[order].astype(np.int32)

    def links(self, guests: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
        """One link of each guest to each other class that has a similar text."""
        rows, elements = _elements(guests.column("text"))
        first, last = (np.searchsorted(self.elements, elements, side) for side in ("left", "right"))
        limits = np.searchsorted(rows, np.arange(guests.num_rows + 1))
        a, b = [], []
        for i, (key, own) in enumerate(zip(guests.column("key").to_numpy(), guests.column("component").to_numpy())):
            low, n = first[limits[i]:limits[i + 1]], (last - first)[limits[i]:limits[i + 1]]
            met = self.at[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
            common = np.bincount(met, minlength=len(self.keys))
            similar = common / np.maximum(self.sizes + len(n) - common, 1) >= threshold
            hits = np.flatnonzero(similar & (self.classes != own))
            hits = hits[np.unique(self.classes[hits], return_index=True)[1]]
            a.append(np.full(len(hits), key))
            b.append(self.keys[hits])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])


def _links_of_guests(threshold: float):
    """Exact links between guests and the texts of their part that are in other classes.

    Reads rows of (band, part, guest, key, component, text), sorted by band, part and
    guest, so that a part's own texts come first. Holds these and one batch of guests.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, hosts = None, [], None
        for batch in batches:
            band, part, guest = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("band", "part", "guest"))
            new = (band[1:] != band[:-1]) | (part[1:] != part[:-1]) | (guest[1:] != guest[:-1])
            starts = np.flatnonzero(np.r_[True, new][:len(band)])
            for start, end in zip(starts, np.r_[starts[1:], len(band)]):
                if place != (band[start], part[start]):
                    place, held, hosts = (band[start], part[start]), [], None
                rows = batch.slice(start, end - start)
                if not guest[start]:
                    held.append(rows)
                elif held:
                    hosts = hosts or _Hosts(pa.Table.from_batches(held))
                    yield hosts.links(rows, threshold)
    return run


@F.arrow_udf(DoubleType())
def text_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column function: the exact weighted Jaccard similarity of two texts' five-word runs."""
    found = []
    for at in range(0, len(a), 256):
        sides = []
        for side in (a[at:at + 256], b[at:at + 256]):
            parts = [(rows + block.first_row, runs) for block in blocks(side, BLOCK_BYTES) for rows, runs in [shingles(block)]]
            sides.append([np.concatenate(x) for x in zip(*parts)])
        rows, runs = (np.concatenate([sides[0][i], sides[1][i]]) for i in (0, 1))
        left = np.arange(len(rows)) < len(sides[0][0])
        order = np.lexsort((runs, rows))
        rows, runs, left = rows[order], runs[order], left[order]
        starts = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (runs[1:] != runs[:-1])][:len(rows)])
        n = len(a[at:at + 256])
        if not len(starts):
            found.append(np.zeros(n))
            continue
        in_a, total = np.add.reduceat(left.astype(np.int64), starts), np.diff(np.r_[starts, len(rows)])
        common = np.minimum(in_a, total - in_a)
        shared = np.bincount(rows[starts], common, n)
        found.append(shared / np.maximum(np.bincount(rows[starts], total, n) - shared, 1))
    return pa.array(np.concatenate(found) if found else np.zeros(0))


def similar_texts(texts: DataFrame, signed: DataFrame, threshold: float, rounds: int) -> DataFrame:
    """Connect the texts of ``signed`` (``key``, ``bands``, ``sketch``; one row a text) that are similar.

    ``texts`` holds each key's ``text``. Returns (``node``, ``component``) for
    the texts that are similar to another.
    """
    spark = signed.sparkSession
    store = lambda df: materialize_table(df, fresh_path(spark, "duplicates"))
    sketch = lambda side: signed.select(F.col("key").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    least = threshold - SKETCH_MARGIN

    def texts_of(keys: DataFrame) -> DataFrame:
        wanted = may_hold(broadcast_bitmap(keys, "key"))
        return store(texts.filter(wanted("key")).dropDuplicates(["key"]))

    def links_of(likely: DataFrame) -> DataFrame:
        known = texts_of(likely.select(F.explode(F.array("a", "b")).alias("key")).distinct())
        text = lambda side: known.select(F.col("key").alias(side), F.col("text").alias(f"text_{side}"))
        return store(likely.join(text("a"), "a").join(text("b"), "b")
                     .filter(text_similarity("text_a", "text_b") >= threshold).select("a", "b"))

    members = signed.select("key", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = store(members.join(crowded, "band"))
    centrality = members.groupBy("key").agg(F.sum("n").alias("meets"))
    members = store(members.join(centrality, "key").select("band", "key", "meets", "n"))
    found, tried, apart = None, None, members.withColumn("component", F.col("key"))
    for _ in range(rounds):
        leaders = apart.groupBy("band").agg(F.max(F.struct("meets", "key", "component")).alias("lead"))
        pairs = (apart.join(leaders, "band").filter("component != lead.component")
                 .select(F.least("lead.key", "key").alias("a"), F.greatest("lead.key", "key").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = store(pairs.join(sketch("a"), "a").join(sketch("b"), "b")
                      .select("a", "b", (sketched_similarity("sketch_a", "sketch_b") >= least).alias("likely")))
        tried = pairs.select("a", "b") if tried is None else tried.unionAll(pairs.select("a", "b"))
        links = links_of(pairs.filter("likely").select("a", "b"))
        found = links if found is None else found.unionAll(links)
        labels = store(connected_components(found, "a", "b"))
        # Texts that joined the leader's class need no further round in this bucket.
        classes = (members.join(labels, members["key"] == labels["node"], "left")
                   .select("band", "key", "meets", "n", F.coalesce("component", "key").alias("component")))
        led = classes.groupBy("band").agg(F.max(F.struct("meets", "key", "component")).alias("lead"))
        apart = classes.join(led, "band").filter("component != lead.component").drop("lead")
    # Each text of a bucket is in one part; those outside the leader's class are guests in all parts.
    # Buckets of two were compared whole.
    outside = store(apart.filter("n > 2").select("band", "key", "component", "n"))
    parts = F.ceil(F.col("n") / PART_TEXTS).cast("int")
    hosts = (classes.join(outside.select("band").distinct(), "band", "left_semi")
             .select("band", F.pmod(F.xxhash64("key"), parts).cast("int").alias("part"), F.lit(False).alias("guest"),
                     "key", "component"))
    guests = outside.select("band", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                            F.lit(True).alias("guest"), "key", "component")
    rest = (hosts.unionAll(guests).join(texts_of(hosts.select("key").distinct()), "key")
            .select("band", "part", "guest", "key", "component", "text")
            .repartition("band", "part").sortWithinPartitions("band", "part", "guest")
            .mapInArrow(_links_of_guests(threshold), "a long, b long"))
    return store(connected_components(found.unionAll(store(rest)), "a", "b"))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                      rounds: int = 2) -> DataFrame:
    """The class of each distinct (``id``, ``key``): documents linked by a similarity of ``threshold`` or more.

    ``key`` is the hash of a text; equal texts are in one class, and so are texts
    that others connect. ``class_id`` is the smallest id in the class. Texts
    without words only equal their exact copies. Rows with a null text are left out.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    texts = texts.withColumn("key", F.xxhash64("text"))
    signed = texts.select("id", "key", signature_of("text").alias("signature")).select("id", "key", "signature.*")
    signed = materialize_table(signed, fresh_path(spark, "signatures"))
    distinct = signed.filter("bands is not null").select("key", "bands", "sketch").dropDuplicates(["key"])
    labels = similar_texts(texts.select("key", "text"), distinct, threshold, rounds)
    members = (signed.groupBy("id", "key").agg(F.count("*").alias("rows"))
               .join(labels, F.col("key") == F.col("node"), "left")
               .select("id", "key", "rows", F.coalesce("component", "key").alias("class")))
    members = materialize_table(members, fresh_path(spark, "classes"))
    first = members.groupBy(F.col("class").alias("same")).agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"), F.sum("rows").alias("class_size"))
    return members.join(first, F.col("class") == F.col("same")).select(
        "id", "key", "rows", F.col("first.id").alias("class_id"), F.col("first.key").alias("first_key"), "class_size")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = 0.8) -> DataFrame:
    """Keep one document of each class, the one with the smallest id, whole and unchanged.

    Rows with a null text all stay; of rows that repeat an id and text one stays.
    """
    classes = duplicate_classes(docs, id_col, text_col, threshold)
    kept = (classes.filter("id <=> class_id and key = first_key")
            .select(F.col("id").alias("kept_id"), F.col("key").alias("kept_key")))
    rows = pack(docs, id=F.col(id_col), text_key=F.when(F.col(text_col).isNotNull(), F.xxhash64(F.col(text_col))))
    same = rows.join(kept, F.expr("text_key = kept_key and id <=> kept_id"))
    copy = F.row_number().over(Window.partitionBy("text_key", "id").orderBy(F.lit(0)))
    one = same.withColumn("copy", copy).filter("copy = 1")
    return unpack(one.select("row").unionAll(rows.filter("text_key is null").select("row")))


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of near duplicates, named after its smallest document, and the class's size."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    classes = duplicate_classes(docs).select("id", "rows", "class_id", "class_size")
    alone = docs.filter("text is null").select("doc_id", F.col("doc_id").alias("class_id"),
                                               F.lit(1).cast("long").alias("class_size"))
    return (classes.select(F.col("id").alias("doc_id"), "class_id", "class_size", F.explode(F.expr(
        "sequence(1L, rows)")).alias("copy")).drop("copy").unionAll(alone))
