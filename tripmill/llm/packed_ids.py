"""Word-aligned coding of token ids: each 64-bit word holds as many ids as its selector says.

The top four bits of a word are the selector, the other 60 hold ids of equal
width. Selector 15 is the escape: one id wider than 30 bits. Each document
starts at a word of its own, and the offsets of a block say which, so NumPy
decodes all words of one selector at once, and any document alone.
"""

from __future__ import annotations

import numpy as np

#: How many ids a word holds and how many bits each takes, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 0, 0, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 0, 0, 60])
SELECTORS = [*range(13), 15]


def _runs(fits: np.ndarray, n: int) -> np.ndarray:
    """Where ``n`` values in a row fit, found by joining ever longer runs."""
    have = 1
    while have < n:
        step = min(have, n - have)
        fits = fits[:-step] & fits[step:]
        have += step
    return fits


def pack(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words for the ids of some documents, and the offset of each document's first word, with the end last."""
    lengths = np.array([len(d) for d in documents], dtype=np.int64)
    ids = np.concatenate([*(d.astype(np.uint64) for d in documents), np.zeros(60, dtype=np.uint64)])
    if len(ids) > 60 and int(ids.max()) >> 60:
        raise ValueError("ids take 60 bits at most")
    size = len(ids) - 60
    selector = np.full(size, 15, dtype=np.int8)
    for s in reversed(SELECTORS[:-1]):
        np.copyto(selector, s, where=_runs(ids < np.uint64(1 << int(WIDTHS[s])), COUNTS[s])[:size])
    steps = COUNTS[selector].tolist()
    begins: list[int] = []
    offsets = [0]
    at = 0
    for end in np.cumsum(lengths).tolist():
        while at < end:
            begins.append(at)
            at += steps[at]
        at = end
        offsets.append(len(begins))
    first = np.array(begins, dtype=np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in SELECTORS:
        here = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s]):
            words[here] |= ids[first[here] + i] << np.uint64(i * WIDTHS[s])
    return words, np.array(offsets, dtype=np.int64)


def unpack(words: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of all documents of a block one after another; ``lengths`` says how many each has."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(COUNTS[selector])))
    document = np.repeat(np.arange(len(lengths)), np.diff(offsets))
    ends = np.cumsum(lengths)
    within = before[:-1] - before[offsets[:-1]][document]
    target = (ends - lengths)[document] + within
    left = lengths[document] - within
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in SELECTORS:
        here = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for i in range(COUNTS[s]):
            here = here[left[here] > i]
            ids[target[here] + i] = words[here] >> np.uint64(i * WIDTHS[s]) & mask
    return ids
