"""Runs functions over Arrow batches in Python workers that may not have this package installed."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PACKAGE = Path(__file__).resolve().parents[1]
_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Sends the package's source to the workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        folder = tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")
        context.addPyFile(shutil.make_archive(f"{folder}/{PACKAGE.name}-source", "zip", PACKAGE.parent, PACKAGE.name))
        _sent_to.add(context.applicationId)


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    send_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)
