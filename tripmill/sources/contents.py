"""Trip files whose bytes lie in a table, one file to a row.

Each file is decoded inside a task with the columns that it has. One that can't be read, or
lacks a required column, becomes a row with the reason, so it never stops the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.contract import CANONICAL, TAXI, TripContract
from tripmill.functions.naming import base_name
from tripmill.operators.normalize import FILE_COLUMN


def decoded_trips(files: DataFrame, contract: TripContract = TAXI) -> DataFrame:
    """Canonical trip rows of all ``files`` (``path``, ``content``), with ``path`` and ``source_file``.

    A file that fails gives a single row with its ``reason``; ``reason`` is null on trips. Files are dealt to tasks by
    path, and Spark joins small ones into tasks of the usual size. A task holds the needed columns of one file at a time:
    all of them are read before any row is passed on, so a file that breaks off leaves no trips behind.
    """
    out = StructType([StructField("path", StringType()), *(StructField(c, contract.type_of(c)) for c in CANONICAL), StructField("reason", StringType())])
    # Plain values only, so that workers need no package but Arrow.
    names = out.fieldNames()
    aliases, required, defaults = contract.alias_map(), contract.required, dict(contract.defaults)
    kinds = {c: "timestamp" if contract.type_of(c).typeName() == "timestamp_ntz" else "double" for c in CANONICAL}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        import pyarrow.parquet as pq

        types = {c: pa.timestamp("us") if kind == "timestamp" else pa.float64() for c, kind in kinds.items()}

        def trips(content: bytes) -> pa.Table:
            file = pq.ParquetFile(pa.BufferReader(content))
            stored = {name.lower(): name for name in reversed(file.schema_arrow.names)}
            chosen = {c: next((stored[n.lower()] for n in options if n.lower() in stored), None) for c, options in aliases.items()}
            missing = [c for c in required if chosen[c] is None]
            if missing:
                raise KeyError(f"missing required columns {missing}")
            table = file.read(columns=[name for name in chosen.values() if name])
            columns = [
                table[name].cast(types[c], safe=False) if name else pa.array([defaults.get(c)] * table.num_rows, types[c])
                for c, name in chosen.items()
            ]
            return pa.table(columns, names=list(chosen))

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                try:
                    rows, reason = trips(content.as_buffer() if content.is_valid else b""), None
                except Exception as error:  # whatever is wrong with a file is that file's outcome
                    reason = f"{type(error).__name__}: {error}".splitlines()[0][:500]
                    rows = pa.table({c: pa.nulls(1, t) for c, t in types.items()})
                for part in rows.combine_chunks().to_batches(max_chunksize=1 << 16):
                    facts = [pa.array([v] * part.num_rows, pa.string()) for v in (path.as_py(), reason)]
                    yield pa.RecordBatch.from_arrays([facts[0], *(part.column(c) for c in names[1:-1]), facts[1]], names=names)

    dealt = files.select("path", "content").repartition("path")
    return dealt.mapInArrow(decode, out).withColumn(FILE_COLUMN, base_name("path"))
