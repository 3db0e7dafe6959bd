"""Word shingles of texts as 64-bit hashes, and their similarity."""

from __future__ import annotations

import numpy as np
import xxhash

from tripmill.llm.dart_minhash import mix
from tripmill.llm.wordbatch import WordBatch

WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, text after text, and how many each text has.

    A text of one to four words has a single shingle of all its words, one without words has none. A
    shingle that a text repeats has another hash each time, so texts compare as multisets.
    """
    batch = WordBatch(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, batch.words), dtype=np.uint64, count=len(batch.words))[batch.ids]
    runs = np.zeros(max(0, len(hashes)), dtype=np.uint64)
    for i in range(WORDS):
        ahead = np.zeros_like(runs)
        ahead[: max(0, len(hashes) - i)] = hashes[i:]
        runs = mix(runs * FACTOR + ahead)
    found = []
    for start, n in zip(batch.offsets[:-1].tolist(), batch.lengths.tolist()):
        own = runs[start : start + n - WORDS + 1] if n >= WORDS else _short(hashes[start : start + n])
        found.append(_numbered(own))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *found]), np.array([len(f) for f in found], dtype=np.int64)


def _short(words: np.ndarray) -> np.ndarray:
    if not len(words):
        return words
    total = np.uint64(len(words))
    for word in words:
        total = mix(np.array([total]) * FACTOR + word)[0]
    return np.array([total])


def _numbered(own: np.ndarray) -> np.ndarray:
    """The sorted hashes, those after the first of a kind changed by their number."""
    own = np.sort(own)
    same = np.flatnonzero(own[1:] == own[:-1]) + 1
    if len(same):
        first = np.searchsorted(own, own[same])
        own[same] = mix(own[same] + (same - first).astype(np.uint64) * FACTOR)
    return own


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' shingles; 0 if one has none."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)
