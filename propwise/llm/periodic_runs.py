"""Periodic runs of words: stretches that repeat a shorter sequence at least twice.

Periods are searched in ranges that double. A run of period ``q`` holds a whole
aligned block of half the range's least period together with the same words ``q``
later. The sum of squared differences between a block and each place it could
recur at is a convolution, worked out for many blocks at once by number-theoretic
transforms. Where it is zero, block and place agree, and their distance is a period to extend.

Many texts are searched together. Their words never compare equal across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from propwise.llm.hashed_words import hashed_words, mixed

LEAST_LENGTH = 12
#: A prime of the form k * 2**27 + 1 with its primitive root, for transforms of up to 2**27 values.
PRIME, ROOT = 2013265921, 31
#: Periods below this are searched in one range; doubled for each further range.
FIRST_RANGE = 8
#: Values transformed at once, and bytes of text searched together.
TRANSFORMED, TOGETHER = 1 << 21, 1 << 21
_P = np.uint64(PRIME)
RESULT = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo the prime."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(base, len(powers), PRIME)))])
    return powers[:count]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in an order that only ``inverse`` needs to know."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        total = a + b
        difference = _reduced((a + _P - b) * _powers(pow(ROOT, (PRIME - 1) // (2 * half), PRIME), half))
        rows = np.stack([np.where(total >= _P, total - _P, total), difference], axis=2).reshape(count, size)
        half //= 2
    return rows


def inverse(rows: np.ndarray) -> np.ndarray:
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], _reduced(pairs[:, :, 1] * _powers(pow(ROOT, (PRIME - 1) // (2 * half) * (2 * half - 1), PRIME), half))
        total = a + b
        rows = np.stack([np.where(total >= _P, total - _P, total), np.where(a >= b, a - b, a + _P - b)], axis=2).reshape(count, size)
        half *= 2
    return _reduced(rows * np.uint64(pow(size, -1, PRIME)))


def _recurrences(codes: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> np.ndarray:
    """For each block of ``size`` codes and each distance from ``low`` up to ``high``: whether their squared differences sum to zero."""
    reach = high - low
    width = 1 << (reach + size - 2).bit_length()
    padded = np.concatenate([codes, np.zeros(high + size, np.uint64)])
    block = padded[blocks[:, None] + np.arange(size)]
    places = padded[blocks[:, None] + low + np.arange(reach + size - 1)]
    turned, window = np.zeros((2, len(blocks), width), np.uint64)
    turned[:, -np.arange(size) % width] = block
    window[:, :places.shape[1]] = places
    products = inverse(_reduced(transform(turned) * transform(window)))[:, :reach]
    sums = np.cumsum(np.pad(_reduced(places * places), ((0, 0), (1, 0))), axis=1)
    squares = _reduced(block * block).sum(axis=1)[:, None] + sums[:, size:] - sums[:, :-size]
    return _reduced(squares) == _reduced(products * np.uint64(2))


class _Words:
    """Words of many texts as numbers, which differ between texts, with sums that compare any two stretches."""

    def __init__(self, hashes: np.ndarray, firsts: np.ndarray) -> None:
        text = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
        order = np.argsort(own := mixed(hashes + mixed(text)), kind="stable")
        ranked, self.size = own[order], len(own)
        same = ranked[1:] == ranked[:-1]
        self.ids = np.empty(self.size, np.int64)
        self.ids[order] = np.concatenate([[0], np.cumsum(~same)]) if self.size else 0
        #: Distance to the next occurrence of the same word.
        self.next = np.full(self.size, self.size, np.int64)
        self.next[order[:-1]] = np.where(same, np.diff(order), self.size)
        self.codes = _reduced(own >> np.uint64(1))
        self._up = np.full(self.size + 1, 0x9E3779B97F4A7C15, np.uint64)
        self._up[0] = 1
        self._up = np.cumprod(self._up, dtype=np.uint64)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * self._up[:-1], dtype=np.uint64)])

    def equal(self, at: np.ndarray, distance: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Whether the words from ``at`` on equal those ``distance`` later; stretches beyond either end never do."""
        a, b = at, at + length
        inside = (a >= 0) & (b + distance <= self.size)
        a, b, d = np.where(inside, a, 0), np.where(inside, b, 0), np.where(inside, distance, 0)
        return inside & ((self._sums[b] - self._sums[a]) * self._up[d] == self._sums[b + d] - self._sums[a + d])

    def stretches(self, low: int, high: int, size: int) -> np.ndarray:
        """Rows of start, end and period of each greatest stretch with a period from ``low`` up to ``high`` that holds a recurring block."""
        longest = np.maximum.reduceat(self.next, np.arange(0, self.size, size))
        blocks = np.flatnonzero(longest[:self.size // size] < high)  # others hold a word that doesn't recur soon enough
        found, step = [], max(1, TRANSFORMED // (4 * high))
        for i in range(0, len(blocks), step):
            row, column = np.nonzero(_recurrences(self.codes, blocks[i:i + step] * size, size, low, high))
            found.append(np.stack([column + low, blocks[i + row]], axis=1))
        if not found:
            return np.zeros((0, 3), np.int64)
        period, block = (pairs := np.concatenate(found))[np.lexsort(pairs.T[::-1])].T
        sure = self.equal(block * size, period, size)
        period, block = period[sure], block[sure]
        joined = np.zeros(len(period) + 1, bool)
        joined[1:-1] = (np.diff(block) == 1) & (np.diff(period) == 0)
        start, end, period = block[~joined[:-1]] * size, (block[~joined[1:]] + 1) * size, period[~joined[:-1]]
        for step in 1 << np.arange(size.bit_length())[::-1]:
            start = start - np.where(self.equal(start - step, period, step), step, 0)
            end = end + np.where(self.equal(end, period, step), step, 0)
        return np.stack([start, end + period, period], axis=1)[end - start >= period]

    def direct(self, run: np.ndarray) -> np.ndarray:
        """All stretches of the run's period that overlap it, word by word."""
        period = run[2]
        same = np.pad(self.ids[:-period] == self.ids[period:], 1)
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        edges = edges[(edges[:, 1] > run[0]) & (edges[:, 0] < run[1]) & (edges[:, 1] - edges[:, 0] >= period)]
        return np.stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)], axis=1)

    def runs(self, longest_text: int) -> np.ndarray:
        """Rows of start, end and least period of all runs, by start, then period."""
        found, low, high, size = [np.zeros((0, 3), np.int64)], 1, FIRST_RANGE, 2
        while 2 * low <= longest_text:
            found.append(self.stretches(low, high, size))
            low, high, size = high, 2 * high, high // 2
        every = np.concatenate(found)
        every = every[every[:, 1] - every[:, 0] >= LEAST_LENGTH]
        exact = [r[None] if (self.ids[r[0]:r[1] - r[2]] == self.ids[r[0] + r[2]:r[1]]).all() else self.direct(r) for r in _least_periods(every)]
        every = _least_periods(np.concatenate([np.zeros((0, 3), np.int64), *exact]))
        every = every[every[:, 1] - every[:, 0] >= LEAST_LENGTH]
        return every[np.lexsort([every[:, 2], every[:, 0]])]


def _least_periods(runs: np.ndarray) -> np.ndarray:
    """Of the periods of each stretch the least: the others are its multiples."""
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[first]


def _searched(texts: list[bytes]) -> Iterator[tuple[np.ndarray, str]]:
    hashes, firsts = hashed_words(texts)
    runs = _Words(hashes, firsts).runs(int(np.diff(firsts).max(initial=0))) if len(hashes) else np.zeros((0, 3), np.int64)
    bounds = np.searchsorted(runs[:, 0], firsts)
    for text, first, a, b in zip(texts, firsts, bounds[:-1], bounds[1:], strict=False):
        own = runs[a:b] - [first, first, 0]
        words = text.split()
        if len(own):
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, own[:, 0] + own[:, 2], 1)
            np.add.at(dropped, own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(dropped.cumsum()[:-1] == 0)]
        yield own, b" ".join(words).decode()


def periodic_runs(text: Column) -> Column:
    """Struct of a text's periodic ``runs`` and the text ``collapsed`` to one period of each.

    A run is a stretch of 12 words or more that repeats its first ``period``
    words, the fewest for which that is true, at least twice and can't be
    extended. Runs come by start, then period; words are counted from 0. The
    collapsed text has single blanks. A null text has no runs and collapses to an empty one.
    """
    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.DataFrame:
        known = [(t or "").encode() for t in texts]
        groups = np.cumsum([0, *map(len, known[:-1])]) // TOGETHER if known else []
        found = [r for _, part in pd.Series(known).groupby(groups) for r in _searched(part.tolist())]
        return pd.DataFrame({"runs": [[{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()] for runs, _ in found],
                             "collapsed": [c for _, c in found]})
    return search(text)
