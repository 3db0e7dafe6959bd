"""Read raw monthly trip files whose schemas differ, in one run.

A plain multi-file Parquet read silently takes one file's columns, and schema
merging fails on ``BIGINT`` against ``DOUBLE``. So the footers are read first -
in parallel, by a Spark job over the path list, with pyarrow inside the tasks -
and the paths are grouped by schema. Each group is one ordinary Parquet scan
that keeps the file's base name as ``source_file``; the groups are then
normalised and unioned by :mod:`tripmill.operators.normalize`.

Only paths and schema strings reach the Spark driver, never rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.contract import TAXI, TripContract
from tripmill.operators.normalize import FILE_COLUMN, missing_required, normalize_all
from tripmill.sources.store import decoded

_FOOTER_SCHEMA = "path string, signature string, columns array<string>, error string"


def arrow_uri(path: str) -> str:
    """The same address for pyarrow, which knows the store that Spark calls ``s3a`` or ``s3n`` as ``s3``."""
    scheme, rest = path.split("://", 1)
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        rows = []
        for path in batch["path"]:
            try:
                if "://" in path:
                    fs, inner = pafs.FileSystem.from_uri(arrow_uri(path))
                elif path.startswith("file:"):
                    fs, inner = pafs.LocalFileSystem(), path[len("file:"):]
                else:
                    fs, inner = pafs.LocalFileSystem(), path
                schema = pq.read_schema(inner, filesystem=fs)
                cols = list(schema.names)
                sig = "|".join(f"{f.name}:{f.type}" for f in schema)
                rows.append((path, sig, cols, None))
            except Exception as exc:  # a missing or unreadable file becomes a failed file
                rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=["path", "signature", "columns", "error"])


def footer_report(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per path: its schema signature and columns, or the read error."""
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    slices = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    return listing.repartition(slices).mapInPandas(_read_footers, _FOOTER_SCHEMA)


def file_base_name() -> F.Column:
    """Decoded base name of the file a row came from."""
    return decoded(F.col("_metadata.file_name"))


def read_trip_files(
    spark: SparkSession,
    paths: Sequence[str],
    contract: TripContract = TAXI,
) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Normalised trips of every readable file, and (path, reason) for the rest.

    Files are grouped by footer schema and each group becomes one scan; a file
    that cannot be read or lacks a required column is reported, not fatal.
    """
    footers = footer_report(spark, paths).collect()
    groups: dict[str, list[str]] = defaultdict(list)
    failures: list[tuple[str, str]] = []
    for row in footers:
        if row.error is not None:
            failures.append((row.path, row.error))
            continue
        missing = missing_required(row.columns, contract)
        if missing:
            failures.append((row.path, f"missing required columns {missing}"))
            continue
        groups[row.signature].append(row.path)
    frames = [
        spark.read.parquet(*group).select("*", file_base_name().alias(FILE_COLUMN))
        for group in groups.values()
    ]
    trips = normalize_all(frames, contract) if frames else None
    return trips, failures
