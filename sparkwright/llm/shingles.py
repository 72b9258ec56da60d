"""Hashes of all words and word shingles of a batch of texts, without a loop over words.

Words are runs of letters, digits and non-ASCII characters of lower-cased UTF-8
text.  A word's hash is its bytes' polynomial modulo 2^64, read off running sums,
so a batch takes a fixed number of array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(65, 91), *range(128, 256)]] = True
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        tables = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], "u8").repeat(size, axis=1)
        tables[:, 0] = 1
        _powers[:] = np.multiply.accumulate(tables, axis=1)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_STEP)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_BASE)
    return h ^ (h >> np.uint64(32))


@dataclass
class Shingled:
    """Shingle hashes of a batch; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def shingled(texts: list[bytes], width: int) -> Shingled:
    """Shingles of ``width`` words.  A text of fewer words is one shingle; one without words has none."""
    data = np.frombuffer(b"\0".join([*texts, b"\0"]), "u1")
    letter = _LETTER[data]
    turns = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    if len(letter) and letter[0]:
        turns = np.concatenate([[0], turns])
    starts, ends = turns[::2], turns[1::2]
    forth, back = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data + np.uint64(1)) * forth[:len(data)], out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * back[starts])
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, edges)  # the first word of each text
    counts = np.diff(first)
    many = np.where(counts >= width, counts - width + 1, counts > 0)
    padded = np.concatenate([words, np.zeros(width, "u8")])
    total = np.zeros(len(words), "u8")
    for j in range(width):
        total = total * np.uint64(_BASE) + padded[j:j + len(words)]
    for i in np.flatnonzero((counts > 0) & (counts < width)):  # the whole of a short text
        h = np.uint64(counts[i])
        for w in words[first[i]:first[i + 1]]:
            h = np.uint64((int(h) * _BASE + int(w)) & 0xFFFFFFFFFFFFFFFF)
        total[first[i]] = h
    bounds = np.concatenate([[0], np.cumsum(many)])
    chosen = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], many)
    return Shingled(mixed(total[chosen]), bounds)
