"""Plans how documents of known lengths fill sequences, from the histogram of their lengths alone.

Patterns of two or three lengths that fill a sequence exactly are enumerated, and
non-negative least squares fits how often to repeat each, so that together they
use up the histogram. The counts are rounded, and what they leave over, short
documents for the most part, goes into the smallest gaps that take it. All of this
works on one number for each length, however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

#: Partners tried for each length as the second of three.
SPREAD = 6
ROUNDS = 500
#: A sequence's documents as (length, how many), and how many sequences are filled this way.
Filled = tuple[tuple[tuple[int, int], ...], int]


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of one to three lengths, padded with 0, that occur in the histogram and add up to its last index."""
    capacity = len(histogram) - 1
    a = np.flatnonzero(histogram)
    found = [np.stack([a, capacity - a, np.zeros_like(a)])]
    up_to = np.cumsum(histogram)
    for i in range(SPREAD):
        # The second length is found at even steps through the documents that still fit beside the first.
        b = np.searchsorted(up_to, up_to[np.maximum(capacity - a - 1, 0)] * (2 * i + 1) // (2 * SPREAD), side="right")
        found.append(np.stack([a, b, capacity - a - b]))
    rows = np.concatenate(found, axis=1).T
    occurs = np.append(histogram > 0, True)
    occurs[0] = True
    rows = rows[(rows >= 0).all(axis=1)]
    return np.unique(np.sort(rows[occurs[rows].all(axis=1)], axis=1), axis=0)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative steps. Long lengths weigh more, as they are harder to place later."""
    weight = np.arange(len(histogram)) / len(histogram)
    repeats = np.full(len(patterns), histogram.sum() / max(1, 3 * len(patterns)))
    wanted = (weight * histogram)[patterns].sum(axis=1)
    for _ in range(ROUNDS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), minlength=len(histogram))
        repeats *= wanted / np.maximum((weight * used)[patterns].sum(axis=1), 1e-12)
    return repeats


def rounded(patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray) -> tuple[list[Filled], np.ndarray]:
    """Whole numbers of sequences by each pattern, most repeated first, and the histogram of what is left."""
    left, filled = histogram.copy(), []
    for i in np.argsort(-repeats, kind="stable").tolist():
        lengths, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        times = min(round(repeats[i]), int((left[lengths] // each).min()))
        if times > 0:
            left[lengths] -= each * times
            filled.append((tuple(zip(lengths[::-1].tolist(), each[::-1].tolist())), times))
    return filled, left


def best_fit(histogram: np.ndarray) -> list[Filled]:
    """Places the longest lengths first, each into the smallest gap that takes it; equal sequences are filled together."""
    capacity = len(histogram) - 1
    gaps: list[int] = []
    by_gap: dict[int, list[Filled]] = {}

    def keep(gap: int, filled: Filled) -> None:
        if gap not in by_gap:
            by_gap[gap] = []
            insort(gaps, gap)
        by_gap[gap].append(filled)

    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, left)
                keep(capacity - each * length, (((length, each),), left // each))
                left %= each
                continue
            gap = gaps[at]
            lengths, times = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
            each = min(gap // length, max(1, left // times))
            taken = min(times, left // each)
            if taken < times:
                keep(gap, (lengths, times - taken))
            keep(gap - each * length, ((*lengths, (length, each)), taken))
            left -= each * taken
    return [filled for gap in gaps for filled in by_gap[gap]]


def sequence_plan(histogram: np.ndarray) -> list[Filled]:
    """How to fill sequences with all documents of a histogram, whose last index is a sequence's length."""
    histogram = np.asarray(histogram, dtype=np.int64)
    patterns = exact_patterns(histogram)
    filled, left = rounded(patterns, fitted_repeats(patterns, histogram), histogram)
    return filled + best_fit(left)
