"""Spelling variants: words that differ by one letter, grouped under their usual form.

Each word is a point: how often it holds each letter. One edit changes at most
two of these counts by one, so near words are near points. A k-d tree over the
points, one for each word length, is searched for every pair of equal lengths and
of lengths that differ by one. A search carries the edit that it has left: it
enters a box if the word's counts are in it or get in with that edit. Words found
are then compared letter by letter.

The top of the trees comes from a sample of the words and deals them into leaves
of a few thousand words; each leaf, with all words whose search reaches it, is
one group of rows, where the tree goes on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.sources.tables import fresh_path, materialize_table

LEAST_LETTERS = 6
#: Distinct words that a task counts before it passes its counts on.
COUNTED = 500_000
#: Words to a leaf of the distributed tree, sampled words that stand for them, and the most leaves.
LEAF_WORDS, SAMPLED, MOST_LEAVES = 4096, 32, 1 << 15
#: Words to a leaf of the tree within a group, and pairs that are compared at a time.
SMALL_LEAF, PAIRS = 48, 1 << 20

#: Dimension of each letter by its code point: a to z, then U+00C0 to U+00FF.
LETTERS = np.zeros(256, dtype=np.int64)
LETTERS[ord("a"):ord("z") + 1] = np.arange(26)
LETTERS[0xC0:] = np.arange(26, 90)
DIMENSIONS = 90
#: In place of the letter that an edit adds or drops: the edit is still free, or not allowed.
FREE, SPENT = -1, -2


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word occurs over all texts: (``word``, ``n``).

    A word is a maximal run of the letters A to Z, a to z and U+00C0 to U+00FF
    with at least ``least_letters`` of them; only A to Z are lower-cased. Null
    and empty texts hold none.
    """
    word = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        give = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()),
                                                   pa.array(found.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes leaves all but A to Z as they are.
                found.update(word.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(found) >= COUNTED:
                    yield give()
                    found.clear()
        yield give()

    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: list[str]) -> np.ndarray:
    """Letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each row holds each letter."""
    out = np.zeros((len(letters), DIMENSIONS), dtype=np.min_scalar_type(-letters.shape[1] - 2))
    for at in range(0, len(letters), 1 << 14):
        part = LETTERS[letters[at:at + (1 << 14)]] + np.arange(len(letters[at:at + (1 << 14)]))[:, None] * DIMENSIONS
        out[at:at + len(part)] = np.bincount(part.ravel(), minlength=len(part) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return out


@dataclass
class Box:
    """A node of the tree: words with fewer than ``least`` of ``letter`` are in ``below``, others in ``above``."""

    letter: int = 0
    least: int = 0
    below: Box | None = None
    above: Box | None = None
    leaf: int = -1


def _halving(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that split the words most evenly, or None if all are alike."""
    middle = np.partition(counts, len(counts) // 2, axis=0)[len(counts) // 2]
    # Either the words under the median or those over it are split off.
    options = [(np.abs(np.count_nonzero(counts < least, axis=0) - len(counts) / 2), least)
               for least in (middle, middle + 1)]
    off, least = min(options, key=lambda o: o[0].min())
    letter = int(off.argmin())
    return None if off[letter] == len(counts) / 2 else (letter, int(least[letter]))


def grow(counts: np.ndarray, size: int, leaves: list[np.ndarray], rows: np.ndarray | None = None) -> Box:
    """A tree with at most ``size`` of the words to a leaf; ``leaves`` gets the rows of each."""
    rows = np.arange(len(counts)) if rows is None else rows
    cut = _halving(counts[rows]) if len(rows) > size else None
    if cut is None:
        leaves.append(rows)
        return Box(leaf=len(leaves) - 1)
    under = counts[rows, cut[0]] < cut[1]
    return Box(*cut, grow(counts, size, leaves, rows[under]), grow(counts, size, leaves, rows[~under]))


def search(box: Box, counts: np.ndarray, rows: np.ndarray, added: np.ndarray,
           dropped: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that the words' edits can reach, each with the rows of the words that reach it.

    ``added`` and ``dropped`` say for each row which letter its edit has added
    and dropped so far, or FREE or SPENT.
    """
    if not len(rows):
        return
    if box.leaf >= 0:
        yield box.leaf, rows
        return
    now = counts[rows, box.letter].astype(np.int64) + (added == box.letter) - (dropped == box.letter)
    for child, inside, edge, edit in ((box.below, now < box.least, now == box.least, dropped),
                                      (box.above, now >= box.least, now == box.least - 1, added)):
        enters = edge & (edit == FREE)
        used = np.where(enters, box.letter, edit)
        took = inside | enters
        yield from search(child, counts, rows[took], *((used[took], dropped[took]) if edit is added else
                                                       (added[took], used[took])))


def _start(n: int, add: int, drop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.arange(n), np.full(n, add), np.full(n, drop)


def _marks(letters: np.ndarray) -> np.ndarray:
    """64 bits a word, of which one edit changes at most two: a bit turns for each further copy of a letter."""
    order = np.sort(letters, axis=1).astype(np.uint64)
    nth = np.zeros(order.shape, dtype=np.uint64)
    for i in range(1, order.shape[1]):
        nth[:, i] = np.where(order[:, i] == order[:, i - 1], nth[:, i - 1] + np.uint64(1), np.uint64(0))
    bit = (order * np.uint64(0x9E3779B97F4A7C15) + nth * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(58)
    return np.bitwise_xor.reduce(np.uint64(1) << bit, axis=1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced or, where ``b`` is longer, inserted letter."""
    if a.shape == b.shape:
        return (a != b).sum(axis=1) == 1
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= a.shape[1]


def _near(points: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words: row of ``others``, row of ``points``, both given by their letters."""
    counts, leaves = _counts(points), []
    tree = grow(counts, SMALL_LEAF, leaves)
    marks, seen = _marks(points), _marks(others)
    start = _start(len(others), FREE, FREE if points.shape[1] == others.shape[1] else SPENT)
    for leaf, rows in search(tree, _counts(others), *start):
        inside = leaves[leaf]
        step = max(1, PAIRS // len(rows))
        for at in range(0, len(inside), step):
            i, j = np.nonzero(np.bitwise_count(seen[rows][:, None] ^ marks[inside[at:at + step]][None, :]) <= 2)
            i, j = rows[i], inside[at:at + step][j]
            for part in range(0, len(i), PAIRS // 8):
                a, b = i[part:part + PAIRS // 8], j[part:part + PAIRS // 8]
                same = _one_edit(others[a], points[b])
                yield a[same], b[same]


def _neighbours(group: pa.Table) -> pa.Table:
    """For a leaf's rows (length, leaf, word, n, visit): how many near words each has and the best of them.

    ``visit`` is 0 for the leaf's own words, 1 for others of their length and 2
    for words one letter shorter. Near words of unequal length count for both.
    """
    order = np.argsort(group["visit"].to_numpy(), kind="stable")
    group = group.take(pa.array(order))
    visit, n, words = group["visit"].to_numpy(), group["n"].to_numpy(), group["word"].to_pylist()
    own, same = int((visit == 0).sum()), int((visit < 2).sum())
    word, near = [], []
    if own:
        points = _matrix(words[:own])
        for first, last, other in ((0, same, False), (same, len(words), True)):
            for a, b in _near(points, _matrix(words[first:last])) if last > first else ():
                word += [a + first, b] if other else [a + first]
                near += [b, a + first] if other else [b]
    word, near = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (word, near))
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.lexsort((np.argsort(np.argsort(np.array(words, dtype=object))), -n))] = np.arange(len(words))
    order = np.lexsort((rank[near], word))
    word, near = word[order], near[order]
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
    text = group["word"].combine_chunks()
    return pa.table({"word": text.take(pa.array(word[starts])), "n_near": np.diff(np.r_[starts, len(word)]),
                     "near": text.take(pa.array(near[starts])), "near_n": n[near[starts]]})


def _deal(trees: dict[int, Box]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each word (word, n) to its own leaf and to all leaves that its search reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.utf8_length(batch.column(0)).to_numpy()
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                counts = _counts(_matrix(batch.column(0).take(pa.array(at)).to_pylist()))
                home = np.empty(len(at), dtype=np.int64)
                for leaf, rows in search(trees.get(length, Box(leaf=0)), counts, *_start(len(at), SPENT, SPENT)):
                    home[rows] = leaf
                for longer, edit in ((0, FREE), (1, SPENT)):
                    for leaf, rows in search(trees.get(length + longer, Box(leaf=0)), counts,
                                             *_start(len(at), FREE, edit)):
                        words = batch.take(pa.array(at[rows]))
                        visit = np.full(len(rows), 2) if longer else (home[rows] != leaf).astype(np.int64)
                        whole = lambda x: pa.array(np.full(len(rows), x, dtype=np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [whole(length + longer), whole(leaf), *words.columns, pa.array(visit.astype(np.int32))],
                            ["length", "leaf", "word", "n", "visit"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Per word of (``word``, ``n``) that has near words: their number and the most frequent of them.

    ``near`` is the near word of largest ``n`` (``near_n``), ties going to the
    smallest in code-point order.
    """
    total = words.count()
    leaves = min(max(1, total // LEAF_WORDS), MOST_LEAVES)
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLED * leaves).collect()]
    size = max(1, round(len(sample) * LEAF_WORDS / max(total, 1)))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = {length: grow(_counts(_matrix(same)), size, []) for length, same in by_length.items()}
    return (words.select("word", "n").mapInArrow(_deal(trees), "length int, leaf int, word string, n long, visit int")
            .groupBy("length", "leaf").applyInArrow(_neighbours, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus")).alias("near_n")))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of each word of (``word``, ``n``), one row a word.

    Two words are near if one inserted, deleted or replaced letter turns one into
    the other. ``form`` is the most frequent near word if it is at least
    ``times`` as frequent as the word, else null; ``root`` is where a chain of
    forms ends, the word itself if it has none; ``n_near`` counts near words and
    ``form_n`` is the form's frequency. Words consist of the letters a to z and
    U+00C0 to U+00FF, occur once and are not null; an empty table gives no rows.
    """
    spark = words.sparkSession
    stored = lambda df: materialize_table(df, fresh_path(spark, "spellings"))
    words = stored(words.select("word", "n"))
    usual = F.expr(f"near_n >= {times} * n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n")))
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    # Every form is ``times`` as frequent as the one before, and each step doubles the part of a chain that is known.
    reach, most = 1, words.agg(F.max("n")).first()[0] or 1
    while times ** reach < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        reach *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
