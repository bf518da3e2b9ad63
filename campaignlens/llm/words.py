"""Words of Arrow text columns as numpy arrays, for operators that hash text in batches.

A word is a maximal run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). The helpers
work on whole batches at once, in blocks of a few megabytes, so memory does not
depend on how many rows a batch holds; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 2 << 20
#: Session option for the size of the batches in which rows travel to Python, and Spark's default.
BATCH_OPTION, BATCH_DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

#: SQL pattern of a word, for counting words with built-in functions.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
BYTE_KEYS[SPACE] = 0


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = -(-n >> 16) << 16  # a little more than asked for, as every worker keeps them
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def send_small_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on, send texts to Python in batches of ``size`` unless the session sets another size.

    Each task holds a batch several times over, in the JVM and in Python.
    """
    if spark.conf.get(BATCH_OPTION) == BATCH_DEFAULT:
        spark.conf.set(BATCH_OPTION, size)


@dataclass
class TextBlock:
    """Some consecutive texts of a column: their bytes and where each word lies.

    ``first_row`` is the row of the first text in the batch, ``bounds`` the byte
    limits of the texts, ``starts`` and ``ends`` the byte limits of the words and
    ``first`` the index of each text's first word (one more entry than texts).
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> slice:
        return slice(self.first_row, self.first_row + len(self.bounds) - 1)

    @property
    def row_of_word(self) -> np.ndarray:
        """For each word the index of its text within the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, keys: np.ndarray = BYTE_KEYS) -> np.ndarray:
        """A 64-bit hash of each word's bytes; bytes whose key is 0 do not count."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        up, down = _Powers.upto(len(self.data))
        return mix(np.add.reduceat(keys[self.data] * up[:len(self.data)], self.starts) * down[self.starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the limits of each text; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    limits = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)), limits


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``size`` bytes of whole texts."""
    data, limits = text_buffers(column)
    at, n = 0, len(limits) - 1
    while at < n:
        to = min(n, max(at + 1, int(np.searchsorted(limits, limits[at] + size, side="right")) - 1))
        yield _block(at, data[limits[at]:limits[to]], limits[at:to + 1] - limits[at])
        at = to


def _block(first_row: int, data: np.ndarray, bounds: np.ndarray) -> TextBlock:
    solid = ~SPACE[data]
    full = bounds[:-1] < bounds[1:]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    begins[heads], stops[tails] = solid[heads], solid[tails]
    starts = np.flatnonzero(begins)
    return TextBlock(first_row, data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, at the index of its first word.

    Runs may cross into the next text; :func:`fits` tells which do not.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= np.uint64(base)
        out += hashes[i:i + n]
    return mix(out)


def fits(first: np.ndarray, length: int) -> np.ndarray:
    """Whether the run of ``length`` words from each word stays inside its text."""
    n = max(0, int(first[-1]) - length + 1)
    return np.repeat(first[1:], np.diff(first))[:n] >= np.arange(n) + length


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    out, done = values, 1
    while done < width and len(out):
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out
