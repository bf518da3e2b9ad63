"""Benchmark questions in training documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names (capitalised words) and units
after numbers become typed placeholders, all else is folded to lower-case words
without punctuation. A capitalised word that opens a sentence may be a name or
not, so a window that holds one has a template of either kind. Documents and benchmark items are hash
joined on windows of their templates, and on windows of their plain words. A
template match counts only if its slots are consistent: equal values in one text
stand where equal values stand in the other, within each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.bitmaps import broadcast_bitmap, marked
from campaignlens.llm.columns import pack, unpack
from campaignlens.llm.words import BYTE_KEYS, TextBlock, _Powers, blocks, fits, mix, windows

WINDOW_WORDS = 13
SHORTEST_ITEM = 5
#: A template of a window needs this many words beside its slots, or lists of numbers would match each other.
LEAST_PLAIN = 4
#: Bytes of text that are read at a time.
BLOCK_BYTES = 1 << 18
#: Words of units; they are placeholders only right after a number.
UNITS = """% percent mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilograms oz lb
lbs pound pounds ton tons tonne tonnes ml l litre litres liter liters gallon gallons s sec second seconds min minute
minutes h hour hours day days week weeks month months year years usd eur gbp dollar dollars euro euros cent cents
degrees celsius fahrenheit kelvin w kw mw v volt volts hz khz mhz ghz kb mb gb tb mph kmh""".split()

Batches = Iterator[pa.RecordBatch]

_KEYS = BYTE_KEYS.copy()
_KEYS[[b for b in range(128) if not chr(b).isalnum()]] = 0
_KEYS[65:91] = _KEYS[97:123]
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?:\n\r")] = True


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, slot kinds (0 none, 1 number, 2 name, 3 unit), possible names and first word of each text.

    A possible name is a capitalised word that opens a sentence; its kind is 0.

    Words without letters or digits are left out.
    """
    data = block.data
    capital = (data >= 65) & (data <= 90)
    if len(data) > 1:  # Latin letters with marks, Greek and Cyrillic: two bytes each
        lead, after = data[:-1], data[1:]
        latin = (lead == 0xC3) & (after >= 0x80) & (after <= 0x9E)
        capital[:-1] |= latin | (lead == 0xCE) & (after >= 0x91) & (after <= 0xA9) | (lead == 0xD0) & (after <= 0xAF)
        data = data.copy()
        data[1:][latin] += 0x20
    keys = _KEYS[data]
    solid = np.flatnonzero(keys)
    at = np.searchsorted(solid, block.starts)
    real = np.flatnonzero(at < len(solid)) if len(solid) else np.zeros(0, np.int64)
    real = real[solid[at[real]] < block.ends[real]]
    first = np.searchsorted(real, block.first)
    if not len(real):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool), first
    heads = solid[at[real]]
    up, down = _Powers.upto(len(data))
    hashes = mix(np.add.reduceat(keys * up[:len(data)], heads) * down[heads])
    stops = np.cumsum(np.r_[0, _STOP[block.data]])
    opens = np.ones(len(real), dtype=bool)  # a sentence starts after a stop and at the start of a text
    opens[1:] = stops[heads[1:]] > stops[heads[:-1]]
    opens[first[:-1][first[:-1] < len(real)]] = True
    kind = np.where(_DIGIT[data[heads]], 1, np.where(capital[heads] & ~opens, 2, 0))
    after_number = np.r_[False, kind[:-1] == 1]
    kind[(kind == 0) & after_number & np.isin(hashes, _UNIT_HASHES)] = 3
    return hashes, kind, (kind == 0) & capital[heads] & opens, first


def _hashes_of(words: list[str]) -> np.ndarray:
    out = []
    for block in blocks(pa.array(words)):
        keys = _KEYS[block.data]
        up, down = _Powers.upto(len(block.data))
        out.append(mix(np.add.reduceat(keys * up[:len(keys)], block.starts) * down[block.starts]))
    return np.concatenate(out)


_UNIT_HASHES = _hashes_of([u for u in UNITS if u.isalnum()])
_SLOTS = mix(np.arange(1, 4, dtype=np.uint64))


def _window_rows(lengths: list[int] | None, bitmap=None) -> Callable[[Batches], Batches]:
    """The windows of (id, key, text) rows: plain ones, and templates with slots and enough other words.

    Without ``lengths`` each text gets windows of 13 words, or one of its own
    length if it is shorter. With a bitmap only windows that it may hold remain.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for block in blocks(batch.column(2), BLOCK_BYTES):
                hashes, kind, maybe, first = _tokens(block)
                row_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                sizes = np.diff(first)
                # As it stands, with sure names as slots, and with possible names as slots too.
                readings = [np.zeros_like(kind), kind, np.where(maybe, 2, kind)]
                opened = np.r_[0, np.cumsum(maybe)]
                for length in lengths or range(SHORTEST_ITEM, WINDOW_WORDS + 1):
                    inside = fits(first, length)
                    if lengths is None and length < WINDOW_WORDS:
                        inside &= sizes[row_of[:len(inside)]] == length
                    if not inside.any():
                        continue
                    for reading, slot in enumerate(readings):
                        reworded, good = reading > 0, inside
                        found = windows(np.where(slot > 0, _SLOTS[slot - 1], hashes), length) + np.uint64(reworded)
                        if reworded:
                            held = np.r_[0, np.cumsum(slot > 0)]
                            held = held[length:] - held[:-length]
                            good = inside & (held > 0) & (length - held >= min(LEAST_PLAIN, length // 2))
                        if reading == 2:
                            good = good & (opened[length:] > opened[:-length])
                        if bitmap is not None:
                            good = good & marked(bitmap.value, found)
                        at = np.flatnonzero(good)
                        if not len(at):
                            continue
                        rows = pa.array(row_of[at] + block.first_row)
                        span = at[:, None] + np.arange(length)
                        is_slot = slot[span] > 0
                        values = pa.ListArray.from_arrays(np.r_[0, np.cumsum(is_slot.sum(axis=1))].astype(np.int32),
                                                          pa.array(hashes[span][is_slot].view(np.int64)))
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(rows), keys.take(rows), pa.array(found[at].view(np.int64)),
                             pa.array(np.full(len(at), length, np.int32)), pa.array(np.full(len(at), reworded)), values],
                            ["id", "key", "window", "length", "reworded", "slots"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds at least 13 consecutive words of.

    Items of 5 to 12 words match as a whole; shorter ones match nothing. Returns
    ``id``, ``key`` (hash of the text), ``item_id``, ``windows`` (matching ones)
    and ``reworded`` (true if numbers, names or units differ everywhere). Null
    texts match nothing. A bitmap of the benchmark's windows thins out the
    documents' windows before the join; it never changes the result.
    """
    schema = "id long, key long, window long, length int, reworded boolean, slots array<long>"
    side = lambda df, i, t: df.select(F.col(i).cast("long").alias("id"), F.xxhash64(t).alias("key"),
                                      F.col(t).alias("text")).filter("text is not null")
    items = (side(benchmark, item_col, item_text_col).mapInArrow(_window_rows(None), schema)
             .select(F.col("id").alias("item_id"), "window", F.col("slots").alias("item_slots"), "length").distinct())
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    bitmap = broadcast_bitmap(items, "window")
    found = side(docs, id_col, text_col).mapInArrow(_window_rows(lengths or [WINDOW_WORDS], bitmap), schema)
    values = lambda *c: F.size(F.array_distinct(F.arrays_zip(*c)))
    consistent = ((values("slots", "item_slots") == values("slots"))
                  & (values("slots", "item_slots") == values("item_slots")))
    return (found.join(items.drop("length"), "window").filter(consistent)
            .groupBy("id", "key", "item_id").agg(F.count("*").alias("windows"), F.min("reworded").alias("reworded")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    held = benchmark_matches(docs, benchmark, id_col, text_col).select(F.col("key").alias("leaked")).distinct()
    rows = pack(docs, text_key=F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)))
    return unpack(rows.join(held, F.expr("text_key = leaked"), "left_anti"))


def benchmark_leak_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    table = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    found = benchmark_matches(table("documents").select("doc_id", "text"), table("benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "windows", "reworded")
