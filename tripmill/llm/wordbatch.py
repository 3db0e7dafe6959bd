"""Words of many texts at once, as integer ids, for vectorised work inside tasks.

Texts stay UTF-8 bytes: splitting bytes at ASCII white space gives exactly the
words ``[^\\x20\\x09-\\x0D]+``. Each distinct word of a batch is looked at once;
everything per occurrence is then NumPy indexing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tripmill.llm.workers import map_batches

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about ``max_bytes``; a longer single text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


class WordBatch:
    """Distinct words of some texts, and each text's words as indexes into them.

    ``words[ids[offsets[i]:offsets[i + 1]]]`` are the words of text ``i`` in order.
    """

    def __init__(self, texts: list[bytes]):
        index: dict[bytes, int] = defaultdict(count().__next__)
        lengths = np.zeros(len(texts) + 1, dtype=np.int64)

        def split() -> Iterator[list[bytes]]:
            for i, text in enumerate(texts, 1):
                words = text.split()
                lengths[i] = len(words)
                yield words

        self.ids = np.fromiter(map(index.__getitem__, chain.from_iterable(split())), dtype=np.int64)
        self.words = list(index)
        self.offsets = np.cumsum(lengths)
        self.lengths = lengths[1:]

    def counts(self) -> np.ndarray:
        """Occurrences of each distinct word."""
        return np.bincount(self.ids, minlength=len(self.words))

    def texts_with(self) -> np.ndarray:
        """How many of the texts have each distinct word."""
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(np.unique(text * max(1, len(self.words)) + self.ids) % max(1, len(self.words)), minlength=len(self.words))

    def sum_by_text(self, per_word: np.ndarray) -> np.ndarray:
        """Sum over each text's words of a value known per distinct word; 0 for a text without words."""
        totals = np.concatenate(([0], np.cumsum(per_word[self.ids]))) if len(self.ids) else np.zeros(1)
        return totals[self.offsets[1:]] - totals[self.offsets[:-1]]


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[list[bytes]], dict[str, object]],
    schema: str,
    text: str = "text",
    keep: list[str] | None = None,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Adds columns that ``compute`` makes from the whole texts of a run of rows, which hold about ``max_bytes``.

    ``keep`` names the columns to carry along, all of them by default. A new
    column takes the place of an existing one of the same name. ``compute`` gets
    null texts as empty ones and returns one value per text for each field of
    ``schema``.
    """
    new = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    out = StructType([*kept, *new])
    # A text that is carried along anyway is not sent to the workers twice.
    source = text if any(f.name == text for f in kept) else "__text"
    rows = docs.select(*(F.col(f"`{f.name}`") for f in kept), *([] if source == text else [F.col(f"`{text}`").alias("__text")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, source, max_bytes):
                made = compute(texts_of(part, source))
                columns = [*part.columns[: len(kept)], *(pa.array(made[f.name], to_arrow_type(f.dataType)) for f in new)]
                yield pa.RecordBatch.from_arrays(columns, names=out.fieldNames())

    return map_batches(rows, run, out)
