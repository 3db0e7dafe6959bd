"""DartMinHash: signatures of weighted sets whose agreement estimates weighted Jaccard similarity.

Imagine a board on which every element has a strip as wide as its weight. Each
unit of a strip has one dart in every interval of ranks, at a hashed place, so
equal elements get equal darts in every text. Each dart belongs to one
coordinate, and a signature keeps the earliest dart of each. Only the lowest
ranks are thrown, as many as it takes to fill all coordinates.
"""

from __future__ import annotations

import numpy as np

COORDINATES = 100
EMPTY = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _throw(strips: np.ndarray, sets: np.ndarray, begin: np.ndarray, end: np.ndarray, table: np.ndarray) -> None:
    """Throws the darts of the strips for the ranks from ``begin`` to ``end`` of their set, and keeps the earliest per coordinate."""
    k = table.shape[1]
    each = (end - begin)[sets]
    first = np.cumsum(each) - each
    rank = (np.arange(int(each.sum())) + np.repeat(begin[sets] - first, each)).astype(np.uint64)
    dart = mix(np.repeat(strips, each) + rank * np.uint64(0x9E3779B97F4A7C15))
    coordinate = ((dart >> np.uint64(44)) * np.uint64(k) >> np.uint64(20)).astype(np.int64)
    # Rank first, then bits of the dart itself: the least value is the earliest dart.
    value = rank << np.uint64(44) | dart & np.uint64((1 << 44) - 1)
    np.minimum.at(table.reshape(-1), np.repeat(sets * k, each) + coordinate, value)


def signatures(strips: np.ndarray, sizes: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """A row of ``k`` darts for each set.

    ``strips`` holds one hash for each unit of weight: an element of weight 2 has two. They lie set after
    set, ``sizes`` of them in each. Empty sets have rows of ``EMPTY``.
    """
    table = np.full((len(sizes), k), EMPTY)
    sets = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.zeros(len(sizes), dtype=np.int64)
    end = np.ceil(k * (np.log(k) + 1) / np.maximum(sizes, 1)).astype(np.int64)
    open_ = sizes > 0
    while open_.any():
        own = np.flatnonzero(open_)
        chosen = open_[sets]
        part = table[own]
        _throw(strips[chosen], np.repeat(np.arange(len(own)), sizes[own]), begin[own], end[own], part)
        table[own] = part
        # Few sets miss a coordinate; they throw as many darts again.
        open_ &= (table == EMPTY).any(axis=1)
        begin, end = end, 2 * end
    return table
