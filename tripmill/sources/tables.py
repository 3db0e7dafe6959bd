"""Named Parquet tables under one base folder.

The trip feed arrives as tables whose rows carry ``source_file``, the base name
of the raw monthly file they came from; all rows of one table share a schema.
Readers only build lazy scans, so column pruning and filter pushdown reach the
Parquet files through every later operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("yellow_trips", "green_trips")
CORRECTION_TABLES = ("yellow_corrections", "green_corrections")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def trip_tables(spark: SparkSession, base_dir: str, names=TRIP_TABLES) -> list[DataFrame]:
    """One frame per trip table; each is one schema group of raw files."""
    return [read_table(spark, base_dir, n) for n in names]
