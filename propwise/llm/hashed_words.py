"""64-bit hashes of all words of many texts at once, in numpy.

Words are runs of bytes other than ASCII blanks. A word's hash is a polynomial
over random byte codes, read from running sums over the joined texts, so no
Python object is made for a word. Equal words have equal hashes everywhere;
different ones collide with a probability of about 2**-64.
"""

from __future__ import annotations

import re

import numpy as np

BLOCK = 1 << 19
_BLANK = re.compile(rb"[\x20\x09-\x0d]")
_BASE = 0x9E3779B97F4A7C15
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``."""
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_IS_BLANK[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * up[:len(raw)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin.

    The second array has one more entry than there are texts. Texts are joined
    and taken in blocks of about half a megabyte cut at blanks, which bounds memory
    for very long texts.
    """
    data = b"\n".join(texts)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        cut = _BLANK.search(data, at + BLOCK)
        end = cut.start() if cut else len(data)
        s, h = _block_words(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.concatenate([[0], np.cumsum(sizes + 1)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), firsts)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of ``width`` neighbouring words; empty if there are fewer."""
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + words[k:k + n]
    return mixed(h)
