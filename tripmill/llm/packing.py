"""Packs whole documents of token ids into sequences of equal length, with as little padding as possible.

Only the histogram of lengths comes to the driver, where :mod:`length_patterns`
plans all sequences. Documents of equal length are interchangeable, so a
document's place follows from its length and its number among the documents of
that length. Tasks number their own rows; sums over tasks make the numbers global.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tripmill.llm.byte_bpe import default_ranks, read_ranks
from tripmill.llm.length_patterns import Filled, sequence_plan
from tripmill.llm.storage import stored
from tripmill.llm.text_ids import ByteLevelIds, valid_texts
from tripmill.llm.wordbatch import text_slices
from tripmill.llm.workers import map_batches

CAPACITY = 2048
TEXT_BYTES = 16 << 20


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0, ranks_path: str | None = None, with_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids`` (little-endian unsigned 32-bit) of every document.

    A document is its byte-level BPE ids and ``end_id``. One longer than ``capacity`` is cut from its end
    into pieces of that length, so that only its first piece may be shorter. A null text is empty, other columns
    are left out, and repeated rows are documents of their own.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ByteLevelIds(read_ranks(ranks_path or default_ranks())))
    out = StructType.fromDDL("doc_id long, piece int, start long, length int, ids_crc32 long" + ", ids binary" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", TEXT_BYTES):
                texts = valid_texts(part.column("text"))
                ids, ends = sent.value.encode(texts)
                ids = np.insert(ids, ends, end_id).astype("<u4", copy=False)
                ends += np.arange(1, len(ends) + 1)
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = sizes[row] - (pieces[row] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                before = (ends - sizes)[row]
                data = memoryview(ids).cast("B")
                spans = [data[4 * a : 4 * b] for a, b in zip((before + start).tolist(), (before + stop).tolist())]
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array((stop - start).astype(np.int32))]
                columns.append(pa.array(np.fromiter(map(zlib.crc32, spans), np.int64, len(spans))))
                if with_ids:
                    columns.append(pa.array([bytes(s) for s in spans], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=out.fieldNames())

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), cut, out)


def _numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``__task`` and ``__nth``: a row's number among the rows of its length in its task."""
    out = StructType([*pieces.schema, *StructType.fromDDL("__task int, __nth long")])
    at = pieces.columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            lengths = batch.column(at).to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            each = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), dtype=np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(each) - each, each)
            nth += met[lengths]
            met += each
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), task, dtype=np.int32)), pa.array(nth)], names=out.fieldNames())

    return map_batches(pieces, number, out)


def _slots(plan: list[Filled]) -> tuple[np.ndarray, ...]:
    """The plan by length: keys of a length's first document in each pattern, the first sequence, documents in each, and their offset."""
    rows, used, first = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length, each in lengths:
            before = used.get(length, 0)
            rows.append((length << 48 | before, before, first, each, offset))
            used[length] = before + times * each
            offset += length * each
        first += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T.copy())


def with_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the place of every row in its sequence, to a table with ``length`` (1 to ``capacity``).

    The rows are written to the shared folder once, since a row's place hangs on its number in its task.
    Existing columns with the names of new ones are replaced. An empty table stays empty.
    """
    rows = stored(_numbered(pieces.drop("sequence_id", "offset"), capacity), "numbered-pieces")
    counts = rows.groupBy("__task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("__before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths-by-task")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    # A few patterns for each possible length, whatever the corpus.
    sent = pieces.sparkSession.sparkContext.broadcast(_slots(sequence_plan(histogram)))
    ranked = rows.join(counts.drop("n"), ["__task", "length"]).withColumn("__nth", F.col("__before") + F.col("__nth"))
    names = [c for c in rows.columns if not c.startswith("__")]
    out = StructType([*(rows.schema[c] for c in names), *StructType.fromDDL("sequence_id long, offset long")])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, before, first, each, offset = sent.value
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "__nth"))
            slot = np.searchsorted(keys, length << 48 | nth, side="right") - 1
            nth -= before[slot]
            new = [first[slot] + nth // each[slot], offset[slot] + nth % each[slot] * length]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, new)], names=out.fieldNames())

    return map_batches(ranked.select(*names, "__nth"), place, out)


def joined_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, ids`` of every sequence, from rows with ``ids`` and their place."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = placed.groupBy("sequence_id").agg(F.sum("length").cast(LongType()).alias("n_tokens"), parts.alias("parts"))
    return joined.select("sequence_id", "n_tokens", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
