"""The tables the batch job maintains under a store root.

* cleaned trips, ``processed/taxis/``, partitioned by ``taxi_type, year, month``;
* the monthly summary, ``output/taxis/``, partitioned by ``year, month, taxi_type``;
* what each file adds to its month's summary, ``file_sums/``, partitioned like the summary
  (``replace`` mode only).

Two write modes:

``append``  - both writes append, one run per file: running a file twice
              doubles its trips and adds a second summary row.
``replace`` - idempotent. The trip table gets ``source_file`` as a last partition
              level and is written with dynamic partition overwrite, so reloading
              a file replaces exactly its own rows. The summary is recomputed for
              the touched periods from the sums of their files (never by averaging
              averages) and written with dynamic overwrite, one row per period.

A partition that must become empty (a reloaded file whose rows no longer
survive, a period left without trips) is emptied with ``INSERT OVERWRITE ...
PARTITION (...)`` through a temporary external table, so Spark itself resolves
and escapes the partition path. Partitions that hold no rows are left alone. Do not mix the two modes under one root.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill.contract import LAYOUT, SUMMARY_SCHEMA, StoreLayout
from tripmill.operators.normalize import FILE_COLUMN
from tripmill.operators.summarize import conform_summary

MODES = ("append", "replace")

# Columns of the cleaned-trip table that its readers rely on.
CLEANED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("trip_duration", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
    ]
)


# One row for each file of a period; a file without surviving trips has 0 trips.
FILE_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("distance_sum", T.DoubleType()),
        T.StructField("fare_sum", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("max_distance", T.DoubleType()),
        T.StructField("min_distance", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("taxi_type", T.StringType()),
    ]
)


def _join(root: str, prefix: str) -> str:
    return f"{root.rstrip('/')}/{prefix.strip('/')}"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TripWarehouse:
    """Readers and writers of the cleaned-trip and summary tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layout: StoreLayout = LAYOUT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.trips_path = _join(self.root, layout.processed)
        self.summary_path = _join(self.root, layout.output)
        self.sums_path = _join(self.root, "file_sums")

    # ------------------------------------------------------------------ trips

    def trip_partitions(self, mode: str) -> tuple[str, ...]:
        parts = tuple(self.layout.trip_partitions)
        return parts + (FILE_COLUMN,) if mode == "replace" else parts

    def write_trips(self, cleaned: DataFrame, mode: str) -> None:
        """Store cleaned trips. Rows are first dealt by partition, so that each gets few files; Spark cuts
        a partition above the advisory size into several tasks, and joins small ones."""
        _check_mode(mode)
        partitions = self.trip_partitions(mode)
        writer = cleaned.hint("rebalance", *(F.col(p) for p in partitions)).write.partitionBy(*partitions)
        if mode == "replace":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.parquet(self.trips_path)

    def read_trips(self, schema: T.StructType = CLEANED_TRIP_SCHEMA) -> DataFrame:
        """The stored trips with the given columns (partition columns included)."""
        return self._read(self.trips_path, schema).select(*schema.names)

    # ---------------------------------------------------------------- summary

    def write_summary(self, summary: DataFrame, mode: str) -> None:
        _check_mode(mode)
        writer = conform_summary(summary).write.partitionBy(*self.layout.summary_partitions)
        if mode == "replace":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.parquet(self.summary_path)

    def read_summary(self) -> DataFrame:
        """The stored summary rows with their real partition keys."""
        return self._read(self.summary_path, SUMMARY_SCHEMA).select(
            *[f.name for f in SUMMARY_SCHEMA]
        )

    # -------------------------------------------------------------- file sums

    def write_file_sums(self, sums: DataFrame) -> None:
        """Replace the sums of every period in ``sums``, which may itself read the stored ones:
        Spark swaps partitions only when all new files are written."""
        periods = self.layout.summary_partitions
        rows = sums.select(*FILE_SUMS_SCHEMA.names).hint("rebalance", *(F.col(p) for p in periods))
        writer = rows.write.partitionBy(*periods).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.sums_path)

    def read_file_sums(self) -> DataFrame:
        return self._read(self.sums_path, FILE_SUMS_SCHEMA).select(*FILE_SUMS_SCHEMA.names)

    def lacks_file_sums(self) -> bool:
        """Whether trips are stored but no sums, as in a store whose first load broke off between the two."""
        return was_written(self.spark, self.trips_path) and not was_written(self.spark, self.sums_path)

    # ---------------------------------------------------------- empty partitions

    def clear_trip_files(self, files: Iterable[tuple[str, int, int, str]]) -> None:
        """Empty the trip partitions of (taxi_type, year, month, source_file)."""
        keys = self.trip_partitions("replace")
        self._clear(self.trips_path, CLEANED_TRIP_SCHEMA, keys, files)

    def clear_summary_periods(self, periods: Iterable[tuple[int, int, str]]) -> None:
        """Empty the summary partitions of (year, month, taxi_type)."""
        self._clear(self.summary_path, SUMMARY_SCHEMA, self.layout.summary_partitions, periods)

    def _clear(
        self,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        values: Iterable[tuple],
    ) -> None:
        key_fields = [schema[k] if k in schema.names else T.StructField(k, T.StringType()) for k in keys]
        values = self._stored(path, key_fields, list(values))
        if not values:
            return
        name = f"tripmill_clear_{uuid.uuid4().hex[:12]}"
        data_fields = [f for f in schema if f.name not in keys]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields + key_fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION {_sql_string(path)}"
        )
        try:
            empty = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_fields
            )
            for value in values:
                spec = ", ".join(
                    f"`{k}` = {_sql_string(str(v)) if isinstance(v, str) else int(v)}"
                    for k, v in zip(keys, value)
                )
                self.spark.sql(f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT {empty} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    # ------------------------------------------------------------------ helpers

    def _stored(self, path: str, key_fields: list[T.StructField], values: list[tuple]) -> list[tuple]:
        """Those partitions of ``values`` that hold rows. Only partition names and row counts are read."""
        if not values:
            return []
        keys = T.StructType(key_fields)
        wanted = self.spark.createDataFrame(values, keys)
        # One row for each partition that a run may have to empty.
        held = self._read(path, keys).join(F.broadcast(wanted), keys.fieldNames(), "left_semi")
        return [tuple(row) for row in held.distinct().collect()]

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, path, schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read with an explicit schema; a table never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def was_written(spark: SparkSession, path: str) -> bool:
    """Whether a table lies there, with or without rows."""
    try:
        spark.read.schema("any_column int").parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return False
    return True


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def import_summaries(warehouse: TripWarehouse, summaries: DataFrame) -> None:
    """Write summary rows (for instance a table left by earlier runs) into the store layout."""
    warehouse.write_summary(summaries, "append")


def merge_summaries(warehouse: TripWarehouse, fresh: DataFrame) -> None:
    """Upsert: fresh rows replace every stored row of their (year, month, taxi_type);
    periods without a fresh row keep their rows. Idempotent."""
    warehouse.write_summary(fresh, "replace")

