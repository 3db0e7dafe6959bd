"""Character n-gram models with modified Kneser-Ney smoothing, kept in sorted key arrays.

A word is read as its characters between word boundaries. Each character becomes
one of 64 symbols, so that an n-gram packs into ``6 * n`` bits: the shorter
suffix and the context of an n-gram are bit operations on its key, and a model
of order 4 has at most 2**24 entries however large its corpus is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.wordbatch import WordBatch, text_slices, texts_of
from tripmill.llm.workers import map_batches

BITS = 6
SYMBOLS = 1 << BITS
BOUNDARY = 0


def _symbol_table() -> np.ndarray:
    """Symbols of the first 128 code points: letters by case, digits, sentence marks, other signs."""
    table = np.full(128, 55, dtype=np.int64)
    for first, letters in ((1, range(ord("a"), ord("z") + 1)), (27, range(ord("A"), ord("Z") + 1))):
        for i, c in enumerate(letters):
            table[c] = first + i
    table[[ord(c) for c in "0123456789"]] = 53
    table[[ord(c) for c in ".,;:?'\"-()"]] = 54
    return table


ASCII_SYMBOLS = _symbol_table()


def word_ngrams(words: list[bytes], order: int, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams of every word, and where each word's keys start.

    A word of ``m`` characters has ``m + 1`` keys: one for each character and one for its end.
    Bytes that are no valid UTF-8 count as replacement characters.
    """
    if not words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    text = b"\n".join(words).decode("utf-8", "replace") + "\n"
    points = np.frombuffer((text.lower() if fold_case else text).encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    symbols = np.where(points < 128, ASCII_SYMBOLS[np.minimum(points, 127)], 56 + points % 8)
    ends = points == 10
    symbols[ends] = BOUNDARY
    starts = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1))
    place = np.arange(len(points)) - np.repeat(starts, np.diff(np.append(starts, len(points))))
    keys = symbols.copy()
    for back in range(1, order):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back]
        earlier[place < back] = BOUNDARY
        keys |= earlier << (BITS * back)
    return keys, starts


def corpus_ngrams(docs: DataFrame, text: str, order: int, fold_case: bool = False, group: str | None = None) -> DataFrame:
    """Counts the n-grams of all words of all texts: ``(part, key, n)``.

    ``group`` names a column by whose value to count apart; without it ``part`` is 0.
    Tasks send one row for each n-gram that they met, so a frequent word costs the
    shuffle no more than a rare one.
    """
    rows = docs.select((F.col(group) if group else F.lit(0)).cast("int").alias("part"), F.col(text).alias("text"))

    def count(batches):
        for batch in batches:
            for piece in text_slices(batch, "text"):
                parts, texts = piece.column("part").to_numpy(zero_copy_only=False), texts_of(piece, "text")
                for part in np.unique(parts):
                    words = WordBatch([texts[i] for i in np.flatnonzero(parts == part)])
                    keys, starts = word_ngrams(words.words, order, fold_case)
                    times = np.repeat(words.counts(), np.diff(np.append(starts, len(keys))))
                    found, which = np.unique(keys, return_inverse=True)
                    totals = np.bincount(which, weights=times, minlength=len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), part, dtype=np.int32)), pa.array(found), pa.array(totals)], names=["part", "key", "n"]
                    )

    return map_batches(rows, count, "part int, key long, n long").groupBy("part", "key").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from the counts of counts."""
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.array([0.0, *(min(max(d, 0.1), k + 0.9) for k, d in enumerate(found))])


@dataclass
class Level:
    """Probabilities of one order: of the keys seen, and the weight that each context leaves to the order below."""

    keys: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray
    below: Level | None
    below_bits: int

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Probability of each key; what was never seen backs off."""
        if not len(self.keys):
            return self.lower(keys)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        result = self.probabilities[at].astype(np.float64)
        missing = np.flatnonzero(self.keys[at] != keys)
        if len(missing):
            result[missing] = self.weight(keys[missing] >> BITS) * self.lower(keys[missing])
        return result

    def weight(self, contexts: np.ndarray) -> np.ndarray:
        """What a context leaves to the order below: all of it if it was never seen."""
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        return np.where(self.contexts[at] == contexts, self.backoff[at], 1.0)

    def lower(self, keys: np.ndarray) -> np.ndarray:
        if self.below is None:
            return np.full(len(keys), 1.0 / SYMBOLS)
        return self.below.lookup(keys & ((1 << self.below_bits) - 1))


def level(keys: np.ndarray, counts: np.ndarray, order: int, below: Level | None) -> Level:
    """One order of a model from sorted distinct keys and their counts, interpolated with the order below."""
    result = Level(keys, np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros(0), below, BITS * (order - 1))
    if not len(keys):
        return result
    taken = discounts(counts)[np.minimum(counts, 3).astype(np.int64)]
    result.contexts, first = np.unique(keys >> BITS, return_index=True)
    totals = np.add.reduceat(counts.astype(np.float64), first)
    result.backoff = np.add.reduceat(taken, first) / totals
    which = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    result.probabilities = ((counts - taken) / totals[which] + result.backoff[which] * result.lower(keys)).astype(np.float32)
    return result


def continuation_levels(keys: np.ndarray, order: int) -> Level | None:
    """The orders below ``order``, each counting in how many different longer n-grams its own occur."""
    if order <= 1:
        return None
    shorter, counts = np.unique(keys & ((1 << (BITS * (order - 1))) - 1), return_counts=True)
    return level(shorter, counts, order - 1, continuation_levels(shorter, order - 1))


def model(keys: np.ndarray, counts: np.ndarray, order: int) -> Level:
    """A whole model from the sorted distinct n-grams of the highest order and their counts."""
    return level(keys, counts, order, continuation_levels(keys, order))
