"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is that of its class given the tokens before it, times that
of the token within its class. There are 4,096 classes: 32 come from the last
letters of a word, each cut into 128 by a hash of the word, so no table of words
is needed to know them. The class is found in twelve choices between two halves
of the classes that remain. Each choice is a softmax over a sum of weights of
hashed features: the previous token, the one before it alone (a skip), and both
together. Without weights every class has its share of the training tokens.

The features are trained one after the other. Every task sums the gradient over
its texts, which is how often each feature met the upper half less how often the
model expected it. The sums are added up, and each weight moves to where the two
would agree; so the result does not depend on how the texts are split over tasks.
Within a class, tokens have the add-one probabilities of their counts over all
training texts. The counts of the words of each block of texts are joined to the
block, so no task and not the driver ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.words import BYTE_KEYS, TextBlock, blocks, mix
from campaignlens.sources.tables import fresh_path, materialize_table

ENDINGS, CHOICES = 32, 12
CLASSES = 1 << CHOICES
FEATURES = 3
#: Weights of a feature and choice: about as many as training tokens, but at most 2^18 (38 MB in all).
LEAST_BITS, MOST_BITS = 14, 18
#: Occurrences as expected that are added to each feature, so that those seen a few times move little.
DAMPING = 10.0
#: Tokens computed at a time, and tokens that a training task reads at least if there are more tasks than cores.
STEP_TOKENS, TASK_TOKENS = 1 << 16, 1 << 28
PIECE = 1 << 14  # sums travel in pieces of so many weights
FINENESS = np.array([1, 1, 1024]).reshape(3, 1)  # and as whole numbers, the expected halves in 1/1024
BLOCK_DOCS = 4096
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

Batches = Iterator[pa.RecordBatch]

_KEYS = BYTE_KEYS.copy()
_KEYS[65:91] = _KEYS[97:123]
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, an end after each text's words, and the first token of each text."""
    n = len(block.bounds) - 1
    first = block.first + np.arange(n + 1)
    tokens, classes = np.full(first[-1], END), np.zeros(first[-1], dtype=np.int64)
    at = np.arange(len(block.starts)) + block.row_of_word
    tokens[at] = block.hashes(_KEYS)
    last = _LOWER[block.data[block.ends - 1]]
    second = np.where(block.ends - 2 >= block.starts, _LOWER[block.data[np.maximum(block.ends - 2, 0)]], np.uint64(0))
    classes[at] = 1 + (mix(last * np.uint64(257) + second) % np.uint64(ENDINGS - 1)).astype(np.int64)
    return tokens, classes * (CLASSES // ENDINGS) + (tokens % np.uint64(CLASSES // ENDINGS)).astype(np.int64), first


def _features(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each feature of every token."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    back, skip = (np.where(place >= k, np.roll(tokens, k), START) for k in (1, 2))
    mixed = [back, skip + np.uint64(1), back * np.uint64(0xD6E8FEB86659FD93) + skip]
    return np.stack([(mix(m) >> np.uint64(32)).astype(np.uint32) for m in mixed])


#: For each choice a hash of each set of classes that can remain before it.
_SETS = [(mix(np.arange(1 << i, 2 << i, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32))
         .astype(np.uint32) for i in range(CHOICES)]


@dataclass
class ClassModel:
    """Chances of the classes: their shares of the training tokens, moved by the weights of features.

    ``shares`` holds the log odds of the upper half for every choice and set of
    remaining classes, ``weights`` an array of (choice, bucket) for each trained feature.
    """

    shares: list[np.ndarray]
    weights: list[np.ndarray]
    bits: int

    @classmethod
    def untrained(cls, mass: np.ndarray, tokens: int) -> ClassModel:
        """The model of ``tokens`` training tokens whose classes have the given (positive) masses."""
        halves = [mass.reshape(2 << i, -1).sum(axis=1).reshape(-1, 2) for i in range(CHOICES)]
        return cls([np.log(h[:, 1] / h[:, 0]).astype(np.float32) for h in halves], [],
                   min(MOST_BITS, max(LEAST_BITS, tokens.bit_length())))

    def buckets(self, choice: int, feature: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return (feature ^ _SETS[choice][classes >> (CHOICES - choice)]) & np.uint32((1 << self.bits) - 1)

    def upper(self, choice: int, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The chance that a choice falls on the upper half, given the choices before it."""
        odds = self.shares[choice][classes >> (CHOICES - choice)]
        for weights, feature in zip(self.weights, features):
            odds += weights[choice][self.buckets(choice, feature, classes)]
        return 1 / (1 + np.exp(-np.clip(odds, -15, 15)))

    def chances(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The chance of each token's class, given its features."""
        found = np.ones(len(classes))
        for at in range(0, len(classes), STEP_TOKENS):
            step = slice(at, at + STEP_TOKENS)
            for i in range(CHOICES):
                upper = self.upper(i, features[:, step], classes[step])
                found[step] *= np.where(classes[step] >> (CHOICES - 1 - i) & 1, upper, 1 - upper)
        return found


def _gradient(model) -> Callable[[Batches], Batches]:
    """For each weight of the next feature, over a task's texts: times met, upper halves found and expected."""
    def run(batches: Batches) -> Batches:
        known = model.value
        size, nth = 1 << known.bits, len(known.weights)
        sums = np.zeros((3, CHOICES, size))
        for batch in batches:
            for block in blocks(batch.column(0)):
                tokens, classes, first = _tokens(block)
                features = _features(tokens, first)
                for at in range(0, len(tokens), 2 * STEP_TOKENS):
                    step, truth = features[:, at:at + 2 * STEP_TOKENS], classes[at:at + 2 * STEP_TOKENS]
                    for i in range(CHOICES):
                        upper = known.upper(i, step, truth)
                        bucket = known.buckets(i, step[nth], truth).astype(np.int64)
                        sums[0, i] += np.bincount(bucket, minlength=size)
                        sums[1, i] += np.bincount(bucket, truth >> (CHOICES - 1 - i) & 1, size)
                        sums[2, i] += np.bincount(bucket, upper, size)
        pieces = sums.reshape(3, -1, PIECE)
        for i in range(pieces.shape[1]):
            # Most sums are small, so whole numbers shrink to about a quarter.
            whole = np.rint(pieces[:, i] * FINENESS).astype(np.int64)
            packed = pa.compress(whole.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([packed], pa.binary())],
                                             ["piece", "sums"])
    return run


def _steps(batches: Batches) -> Batches:
    """The weights of each piece, from the sums of all tasks."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[piece] = total.get(piece, 0) + np.frombuffer(
                pa.decompress(sums.as_buffer(), 3 * 8 * PIECE, "zstd"), np.int64)
    for piece, sums in total.items():
        met, found, expected = sums.reshape(3, -1) / FINENESS
        expected = np.clip(expected, 1e-6 * met, (1 - 1e-6) * met)
        usual = DAMPING * np.where(met > 0, expected, 0.5) / np.maximum(met, 1)
        upper = np.log((found + usual) / (expected + usual))
        lower = np.log((met - found + DAMPING - usual) / (met - expected + DAMPING - usual))
        weights = np.where(met > 0, upper - lower, 0).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([weights.tobytes()], pa.binary())],
                                         ["piece", "weights"])


def train_classes(texts: DataFrame, mass: np.ndarray, tokens: int, text_col: str = "text") -> ClassModel:
    """The class model of all the given texts, which hold ``tokens`` tokens; at most 38 MB whatever their number.

    ``mass`` is what each class weighs before any feature is known. Texts are read
    once for each feature, in few tasks, as each sends sums as large as the weights.
    """
    context = texts.sparkSession.sparkContext
    model = ClassModel.untrained(mass, tokens)
    texts = texts.select(text_col).coalesce(max(context.defaultParallelism, tokens // TASK_TOKENS))
    for _ in range(FEATURES if tokens else 0):
        sums = texts.mapInArrow(_gradient(context.broadcast(model)), "piece int, sums binary")
        found = sums.repartition("piece").mapInArrow(_steps, "piece int, weights binary").collect()
        weights = b"".join(r.weights for r in sorted(found, key=lambda r: r.piece))
        model = replace(model, weights=[*model.weights, np.frombuffer(weights, np.float32).reshape(CHOICES, -1)])
    return model


def _vocabulary(batches: Batches) -> Batches:
    """The distinct tokens of each block of texts, with their class and number in training texts."""
    for batch in batches:
        home, held = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.r_[True, home[1:] != home[:-1]])
        for lo, hi in zip(cuts, np.r_[cuts[1:], len(home)]):
            words, kinds, counts = [], [], []
            for block in blocks(batch.column(2).slice(lo, hi - lo)):
                tokens, classes, first = _tokens(block)
                trains = np.repeat(~held[lo:hi][block.rows], np.diff(first))
                order = np.argsort(tokens)
                tokens, classes, trains = tokens[order], classes[order], trains[order]
                starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
                words.append(tokens[starts])
                kinds.append(classes[starts])
                counts.append(np.add.reduceat(trains.astype(np.int64), starts))
            tokens, classes, counts = map(np.concatenate, (words, kinds, counts))
            order = np.argsort(tokens)
            tokens, classes, counts = tokens[order], classes[order], counts[order]
            starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), home[lo])), pa.array(tokens[starts].view(np.int64)),
                 pa.array(classes[starts].astype(np.int32)), pa.array(np.add.reduceat(counts, starts))],
                ["home", "word", "class", "n"])


SCORES = ("id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def _scorer(model, n_all: int, n_words: int, by_class: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores the texts of a block, given the counts of the block's words."""
    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        words = counts.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, known = np.r_[words[order], np.uint64(2**64 - 1)], np.r_[counts.column("total").to_numpy()[order], 0]
        texts = texts.combine_chunks()
        found = []
        for block in blocks(texts.column("text")):
            tokens, classes, first = _tokens(block)
            at = np.searchsorted(words, tokens)
            count = np.where(words[at] == tokens, known[at], 0)
            chance = model.value.chances(_features(tokens, first), classes)
            base = np.log10((count + 1) / (n_all + n_words + 1))
            full = np.log10(chance * (count + 1) / by_class[classes])
            per_text = lambda x: np.add.reduceat(x, first[:-1])
            found.append((np.diff(first), per_text((count > 0).astype(np.int64)), per_text(base), per_text(full)))
        sizes, seen, base, full = map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * 4
        return pa.table({"id": texts.column("id"), "held_out": texts.column("held_out"),
                         "n_tokens": pa.array(sizes.astype(np.int64)), "n_known": pa.array(seen.astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(sizes), n_all, np.int64)),
                         "base_score": pa.array(base), "score": pa.array(full)})
    return run


def score_texts(docs: DataFrame, held_out: Column, home: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of those not held out.

    ``home`` deals the rows into blocks of a few thousand texts; it must not
    change when the rows are read again. Tokens are the lower-cased (A-Z) words
    and one end per text. Null texts are empty: an end only. A null in
    ``held_out`` counts as false. ``base_score`` is the same under the add-one
    unigram model of the training texts.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` and ``score``.
    """
    spark = docs.sparkSession
    rows = docs.select(home.cast("long").alias("home"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).cast("long").alias("id"))
    words = (rows.select("home", "held_out", "text")
             .mapInArrow(_vocabulary, "home long, word long, class int, n long"))
    word = Window.partitionBy("word").orderBy("home")
    everywhere = word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words = materialize_table(words.select("home", "word", "class", F.sum("n").over(everywhere).alias("total"),
                                           (F.row_number().over(word) == 1).alias("once")).filter("total > 0"),
                              fresh_path(spark, "vocabulary"))
    by_class = np.ones(CLASSES)
    n_all = n_words = 0
    for r in words.filter("once").groupBy("class").agg(F.sum("total").alias("n"), F.count("*").alias("v")).collect():
        by_class[r["class"]] = r.n + r.v + 1
        n_all, n_words = n_all + r.n, n_words + r.v
    model = train_classes(rows.filter(~F.col("held_out")).select("text"), by_class, n_all)
    score = _scorer(spark.sparkContext.broadcast(model), n_all, n_words, by_class)
    return (rows.groupBy("home").cogroup(words.select("home", "word", "total").groupBy("home"))
            .applyInArrow(score, SCORES))


def language_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    place = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_DOCS))
    docs = docs.select("doc_id", "text", place.alias("place"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, held, F.col("place")).withColumnRenamed("id", "doc_id")
