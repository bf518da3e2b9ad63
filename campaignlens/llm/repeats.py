"""Removing passages that an earlier document already holds (seed and extend).

Documents are seeded with winnowed anchors: of the short word runs inside each
window of ``length`` words, the one with the smallest hash. Two equal windows
have the same anchor, so a window can only repeat where its anchor is shared by
several documents. From each shared anchor the match is extended to both sides,
up to every window that the anchor stands for, and each extended window is
compared with those that other documents hold around the same anchor. Windows that repeat and touch or overlap
form one maximal repeat; its words are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.bitmaps import broadcast_bitmap, marked
from campaignlens.llm.columns import pack, unpack
from campaignlens.llm.words import TextBlock, blocks, fits, mix, sliding_min, windows

SEED_WORDS = 5
Batches = Iterator[pa.RecordBatch]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = 13) -> DataFrame:
    """Cut from each text the words that repeat an earlier document.

    A word goes if any window of ``length`` words over it also starts in a
    document with a smaller id. Windows are judged on the input texts, so the
    first holder of a passage keeps it. White space after kept words stays.

    Returns the input columns with the shortened text, plus ``n_words`` and
    ``n_removed`` (both of the input text). Null and empty texts have no words;
    texts shorter than a window are unchanged; a document without an id neither
    loses words nor takes any from others; repeated rows are treated alike, as
    equal ids are not smaller.
    """
    rows = pack(docs, id=F.col(id_col).cast("long"), text=F.col(text_col))
    # Equal ids can hold different texts: the text's hash tells them apart.
    rows = rows.withColumn("version", F.xxhash64("text"))
    texts = rows.select("id", "version", "text").filter("id is not null and text is not null")
    anchors = (texts.select("id", "text").mapInArrow(_anchors(length), "anchor long, lowest long, highest long")
               .groupBy("anchor").agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
               .filter("lowest < highest"))
    shared = broadcast_bitmap(anchors, "anchor")
    runs = texts.mapInArrow(_extend(length, shared), "anchor long, id long, version long, at int, settled boolean, "
                                                     "windows array<long>")
    first = F.min("id").over(Window.partitionBy("anchor", "window"))
    repeats = (runs.repartition("anchor")
               .select("anchor", "id", "version", "at", "settled", F.posexplode("windows").alias("step", "window"))
               .withColumn("first", first).filter("settled or first < id")
               .groupBy("id", "version").agg(F.collect_list(F.expr("at + step")).alias("windows")))
    cut = rows.join(repeats, ["id", "version"], "left").withColumn("cut", _cutter(length)("text", "windows"))
    return unpack(cut, **{text_col: F.when(F.col("text").isNotNull(), F.col("cut.text")),
                          "n_words": F.col("cut.n_words"), "n_removed": F.col("cut.n_removed")})


def _seeds(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word hashes, the anchor of each window and whether the window is inside one text."""
    hashes = block.hashes()
    seed = min(SEED_WORDS, length)
    return hashes, sliding_min(windows(hashes, seed), length - seed + 1), fits(block.first, length)


def _anchors(length: int) -> Callable[[Batches], Batches]:
    """Each block's distinct anchors with the smallest and largest id that hold them."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                _, anchor, inside = _seeds(block, length)
                if not inside.any():
                    continue
                anchor, holder = anchor[inside], ids[block.rows][block.row_of_word[:len(inside)][inside]]
                new = np.r_[True, (anchor[1:] != anchor[:-1]) | (holder[1:] != holder[:-1])]
                anchor, holder = anchor[new], holder[new]
                order = np.argsort(anchor)
                anchor, holder = anchor[order], holder[order]
                starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[starts].view(np.int64)), pa.array(np.minimum.reduceat(holder, starts)),
                     pa.array(np.maximum.reduceat(holder, starts))], ["anchor", "lowest", "highest"])
    return run


def _extend(length: int, shared) -> Callable[[Batches], Batches]:
    """The hashes of the windows that each shared anchor stands for, one row a run of windows.

    A window that a smaller id holds within the same block is settled at once:
    its run goes without hashes and under a key of its own, so that a passage that
    very many documents share sends few rows to the task that compares it.
    """
    def run(batches: Batches) -> Batches:
        bitmap = shared.value
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in blocks(batch.column(2)):
                hashes, anchors, inside = _seeds(block, length)
                at = np.flatnonzero(inside & marked(bitmap, anchors)) if len(anchors) else np.zeros(0, np.int64)
                if not len(at):
                    continue
                anchor, window, row = anchors[at], windows(hashes, length)[at], block.row_of_word[at]
                holder = ids[block.rows][row]
                order = np.lexsort((holder, window))
                w, h = window[order], holder[order]
                group = np.flatnonzero(np.r_[True, w[1:] != w[:-1]])
                lowest = np.repeat(h[group], np.diff(np.r_[group, len(h)]))
                settled = np.zeros(len(at), dtype=bool)
                settled[order] = h > lowest
                starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (anchor[1:] != anchor[:-1])
                                              | (row[1:] != row[:-1]) | (settled[1:] != settled[:-1])])
                sizes, done = np.diff(np.r_[starts, len(at)]), settled[starts]
                own = mix(holder[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                          + at[starts].astype(np.uint64))
                hashed = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32),
                                                  pa.array(np.where(settled, np.uint64(0), window).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(done, own, anchor[starts]).view(np.int64)), pa.array(holder[starts]),
                     pa.array(versions[block.rows][row[starts]]),
                     pa.array((at[starts] - block.first[row[starts]]).astype(np.int32)),
                     pa.array(done), hashed],
                    ["anchor", "id", "version", "at", "settled", "windows"])
    return run


def _cutter(length: int) -> Callable[..., Column]:
    """A column function that removes the words under the given windows from a text."""
    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        data, limits, counts, removed = [], [np.zeros(1, np.int64)], [], []
        at_all = repeats.flatten().to_numpy(zero_copy_only=False)
        sizes = np.r_[0, np.cumsum(repeats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
        for block in blocks(texts):
            n = len(block.bounds) - 1
            lo, hi = sizes[block.first_row], sizes[block.first_row + n]
            row = np.repeat(np.arange(n), np.diff(sizes[block.first_row:block.first_row + n + 1]))
            at = at_all[lo:hi] + block.first[row]
            words = len(block.starts)
            depth = np.bincount(at, minlength=words + 1) - np.bincount(at + length, minlength=words + 1)
            keep = np.cumsum(depth)[:words] == 0
            # A word's bytes reach up to the next word; white space before the first word is its text's.
            edge = np.r_[block.starts, len(block.data)]
            kept_bytes = np.ones(len(block.data), dtype=bool)
            gone = np.flatnonzero(~keep)
            mark = np.zeros(len(block.data) + 1, dtype=np.int32)
            ends = np.minimum(edge[gone + 1], block.bounds[1:][block.row_of_word[gone]])
            np.add.at(mark, edge[gone], 1)
            np.add.at(mark, ends, -1)
            kept_bytes = np.cumsum(mark[:-1]) == 0
            data.append(block.data[kept_bytes])
            total = np.r_[0, np.cumsum(kept_bytes)]
            limits.append(total[block.bounds[1:]] + limits[-1][-1])
            counts.append(np.diff(block.first))
            lost = np.r_[0, np.cumsum(~keep)]
            removed.append(np.diff(lost[block.first]))
        body = np.concatenate(data) if data else np.zeros(0, np.uint8)
        text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.concatenate(limits)), pa.py_buffer(body))
        column = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
        return pa.StructArray.from_arrays([text.cast(pa.string()), column(counts), column(removed)],
                                          ["text", "n_words", "n_removed"])
    return cut


def repeated_passages_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, words lost to earlier documents, and a digest of the words kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return (drop_repeated_passages(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")))
