"""Fill-in-the-middle: a text cut into prefix, middle and suffix, with the middle moved to its end.

Cuts fall between lines. The texts of many rows lie one after another in one
buffer, read as 64-bit words: arithmetic on a word marks the bytes that end a line or begin
a character, a bit count says how many a word has, and running sums find the word that
holds any given mark. Only the place inside that word is left to resolve.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.llm.wordbatch import text_slices, texts_of
from tripmill.llm.workers import map_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
LOW, HIGH, EACH = (np.uint64(int(byte * 8, 16)) for byte in ("7f", "80", "01"))
ONE = np.uint64(1)
NEW = "n long, form string, prefix_chars long, middle_chars long, __output binary"


class Marks:
    """Marked bytes of a buffer: the high bit of each is set in ``words``."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.up_to = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        word = places >> 3
        within = self.words[word] & ((ONE << (places & 7).astype(np.uint64) * np.uint64(8)) - ONE)
        return self.up_to[word] + np.bitwise_count(within)

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """Where the marked byte with each number, from 0, lies."""
        word = np.minimum(np.searchsorted(self.up_to, numbers, side="right"), len(self.words)) - 1
        marks, skip = self.words[word], numbers - self.up_to[word]
        for i in range(7):
            marks = np.where(skip > i, marks & (marks - ONE), marks)
        return word * 8 + (np.bitwise_count((marks & -marks) - ONE) >> 3)


def line_ends(words: np.ndarray) -> np.ndarray:
    """Marks each line feed."""
    other = words ^ EACH * np.uint64(ord("\n"))
    return ~((other & LOW) + LOW | other) & HIGH


def character_starts(words: np.ndarray) -> np.ndarray:
    """Marks each byte that begins a code point in UTF-8: all but those of the form 10xxxxxx."""
    return (~words | words << ONE) & HIGH


def rearranged(texts: list[bytes], ids: list[object], seed: str, fim_percent: int, spm_percent: int) -> tuple[list, ...]:
    """For each text its number of lines, form, characters of prefix and middle, and output."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    joined = b"".join(texts)
    words = np.frombuffer(joined + bytes(16 - len(joined) % 8), dtype="<u8")
    last = ends[sizes > 0] - 1
    lines = line_ends(words)
    np.bitwise_or.at(lines, last >> 3, np.uint64(0x80) << (last & 7).astype(np.uint64) * np.uint64(8))
    lines, characters = Marks(lines), Marks(character_starts(words))

    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in ids]
    draws = np.frombuffer(b"".join(d[:16] for d in digests), dtype=">u4").reshape(-1, 4).astype(np.int64)
    earlier = lines.before(starts)
    n = lines.before(ends) - earlier
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    places = np.where(cuts > 0, lines.place(np.maximum(earlier[:, None] + cuts - 1, 0)) + 1, starts[:, None])
    read = [characters.before(p) for p in (starts, places[:, 0], places[:, 1])]
    prefix_chars, middle_chars = (b - a for a, b in zip(read, read[1:]))

    forms: list[str] = []
    outputs: list[bytes] = []
    for text, a, b, whole, first in zip(texts, (places[:, 0] - starts).tolist(), (places[:, 1] - starts).tolist(), (draws[:, 2] % 100 >= fim_percent).tolist(), (draws[:, 3] % 100 < spm_percent).tolist()):
        if whole or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            forms.append("plain")
            outputs.append(text)
            continue
        prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
        forms.append("spm" if first else "psm")
        outputs.append(suffix + prefix + middle if first else prefix + suffix + middle)
    chars = ([None if f == "plain" else c for f, c in zip(forms, counts.tolist())] for counts in (prefix_chars, middle_chars))
    return n, forms, *chars, outputs


def with_fill_in_middle(docs: DataFrame, seed: str = "7", fim_percent: int = 100, spm_percent: int = 50, keep: list[str] | None = None) -> DataFrame:
    """Adds ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the rearranged text, to every document.

    ``docs`` has ``doc_id`` and ``text``. The SHA-256 digest of seed and id decides the form and
    both cuts, so reruns agree and rows that share an id are cut alike. A null text is empty. Texts that are
    empty or contain one of the three markers stay ``plain``, as do those beyond ``fim_percent``. Long texts are
    taken whole. ``keep`` names the columns to carry along, all by default; columns with the names of new ones are replaced.
    """
    new = StructType.fromDDL(NEW)
    kept = [f for f in docs.schema if f.name.lower() not in {*(c.name for c in new), "output"} and (keep is None or f.name in keep)]
    out = StructType([*kept, *new])
    rows = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col("doc_id").alias("__id"), F.col("text").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "__text"):
                made = rearranged(texts_of(part, "__text"), part.column("__id").to_pylist(), seed, fim_percent, spm_percent)
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *(pa.array(v, k) for v, k in zip(made, kinds))], names=out.fieldNames())

    return map_batches(rows, run, out).withColumn("output", F.col("__output").cast("string")).drop("__output")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. Only the three markers that the form put in are in it."""
    p, s, m = (mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def between(after: str, until: str | None) -> Column:
        rest = F.substring_index(output, after, -1)
        return F.substring_index(rest, until, 1) if until else rest

    psm = F.concat(between(p, s), between(m, None), between(s, m))
    spm = F.concat(between(p, m), between(m, None), between(s, p))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
