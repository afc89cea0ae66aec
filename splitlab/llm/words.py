"""Words of a text as 64-bit hashes, computed on whole byte arrays.

A word is a run of characters other than space and the control characters tab to carriage return. A word's hash
is a polynomial in its bytes modulo 2**64 with random byte values, so all words of a text come from one running sum.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
BLOCK = 1 << 20  # bytes whose running sum is held at once

_values = np.random.default_rng(20_250_101).integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
BYTE_VALUE = _values
FOLDED_VALUE = _values.copy()
FOLDED_VALUE[65:91] = _values[97:123]  # A-Z like a-z

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Outside of plain words: all ASCII characters but letters and digits
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BASE = 0x9E3779B97F4A7C15


def _power_table(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_powers, _inverse = _power_table(BASE, BLOCK), _power_table(pow(BASE, -1, 2**64), BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_spans(data: np.ndarray, outside: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte of each word, a run of bytes that are not ``outside``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~outside[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n < len(_powers):
        return _powers, _inverse
    return _power_table(BASE, n), _power_table(pow(BASE, -1, 2**64), n)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """A hash for each word; ``FOLDED_VALUE`` as ``values`` treats A-Z like a-z."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + BLOCK, side="right")))
        powers, inverse = _powers_to(int(ends[last - 1] - origin))
        part = data[origin : ends[last - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[e] - sums[s]) * inverse[s]
        first = last
    return mix(out)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words; fewer words than that are one run, no words none."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        total = total * U(BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mix(total + U(n))


def shingles(data: np.ndarray, n: int) -> np.ndarray:
    """The sorted set of lower-cased ``n``-word runs of a text, as hashes."""
    return np.unique(windows(word_hashes(data, *word_spans(data), FOLDED_VALUE), n))
