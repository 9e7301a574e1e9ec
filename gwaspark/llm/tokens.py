"""Hashes of words, shingles and windows, computed on the UTF-8 bytes of many texts at once.

The hash of a stretch of tokens is a polynomial in 64-bit arithmetic over random token
values, so the hash of any stretch follows from two running sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit value of each element (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Sums:
    """Running sums over token values; ``stretch`` hashes any stretches of them."""

    def __init__(self, values: np.ndarray) -> None:
        size = 1 << max(16, len(values).bit_length())
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(size, BASE)[: len(values)], out=self.total[1:])
        self.inverse = _powers(size, pow(BASE, -1, 1 << 64))

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between separators (ASCII white space), and each text's first word.

    The last result has one more entry than there are texts.
    """
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Sums(BYTE_VALUES[data]).stretch(starts, ends)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    sums = Sums(word_hashes(data, starts, ends))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        begin = np.arange(a, max(a + 1, b - size + 1)) if b > a else np.empty(0, np.int64)
        out.append(np.unique(sums.stretch(begin, np.minimum(begin + size, b))))
    return out
