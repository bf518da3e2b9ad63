"""DartMinHash: min-hash signatures of weighted sets in time near the set's size.

Every unit of an element's weight is a region at which darts are thrown, the
same ones in whatever document the element occurs. A dart has a time and a
coordinate of the signature; the earliest dart of each coordinate is the
signature. Two documents agree in a coordinate with a probability equal to their
weighted Jaccard similarity: the summed smaller weights over the summed larger
ones. Darts are thrown in time slices that double in length, and a document stops
as soon as all its coordinates are hit, so a signature of k coordinates costs
about k log k darts, not k for each element.
"""

from __future__ import annotations

import math

import numpy as np

from campaignlens.llm.words import TextBlock, fits, mix, windows

COORDINATE_BITS = 8
COORDINATES = 1 << COORDINATE_BITS
NO_DART = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: TextBlock, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``words`` words; a shorter text is one run."""
    hashes = block.hashes()
    inside = fits(block.first, words)
    runs, rows = windows(hashes, words)[inside], block.row_of_word[:len(inside)][inside]
    counts = np.diff(block.first)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = np.array([windows(hashes[block.first[i]:block.first[i + 1]], int(counts[i]))[0] for i in short])
        runs, rows = np.r_[runs, whole], np.r_[rows, short]
    return rows, runs


def _counts_of_darts(width: int) -> np.ndarray:
    """Cumulative probabilities of the number of darts in a region, Poisson with mean ``width``."""
    n = np.arange(int(width + 12 * math.sqrt(width) + 12))
    return np.cumsum(np.exp(n * math.log(width) - width - np.array([math.lgamma(i + 1) for i in n])))


def signatures(rows: np.ndarray, elements: np.ndarray, n_rows: int) -> np.ndarray:
    """One signature of 256 coordinates per document; an element weighs as often as it occurs.

    ``rows`` says which document each occurrence is in. A document without
    elements has the value ``NO_DART`` in every coordinate.
    """
    row_bits = max(1, int(n_rows).bit_length())
    key = np.sort((rows.astype(np.uint64) << np.uint64(64 - row_bits)) | (elements >> np.uint64(row_bits)))
    rows = (key >> np.uint64(64 - row_bits)).astype(np.int64)
    # 40 bits identify an element alike in every batch, whatever its number of documents.
    element = key << np.uint64(row_bits) >> np.uint64(24)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    unit = np.arange(len(key)) - np.repeat(starts, np.diff(np.r_[starts, len(key)]))
    region = mix(element * _STEP + unit.astype(np.uint64))
    out = np.full(n_rows * COORDINATES, NO_DART, dtype=np.uint64)
    width, at = 1, 0
    while len(region):
        thrown = mix(region + np.uint64((2 * at + 1) * int(_STEP) % 2**64))
        darts = np.searchsorted(_counts_of_darts(width), (thrown >> np.uint64(11)) / float(2**53))
        which = np.repeat(np.arange(len(region)), darts)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        # The top bits of a dart are its coordinate, the others its time within the slice.
        dart = mix(thrown[which] + (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
        slot = rows[which] * COORDINATES + (dart >> np.uint64(64 - COORDINATE_BITS)).astype(np.int64)
        if at:
            free = out[slot] == NO_DART  # coordinates hit in an earlier slice are settled
            dart, slot = dart[free], slot[free]
        hit = np.full(len(out), NO_DART, dtype=np.uint64) if at else out
        np.minimum.at(hit, slot, dart)
        out = np.minimum(out, hit)
        unfinished = (out.reshape(-1, COORDINATES) == NO_DART).any(axis=1)
        going = unfinished[rows]
        rows, region = rows[going], region[going]
        width, at = (width * 2 if at else 1), at + 1
    return out.reshape(-1, COORDINATES)
