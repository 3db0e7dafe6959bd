"""Jobs that write the trip and summary tables, each into a fresh store root.

Every run gets its own folder under the shared root (see
:mod:`tripmill.workspace`), so runs never interfere; the returned DataFrame
reads the written tables back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.contract import LAYOUT, SUMMARY_SCHEMA
from tripmill.operators import clean as cleaning
from tripmill.operators.load import load_file_contents, load_trip_files, report_frame, run_monthly_file
from tripmill.operators.normalize import FILE_COLUMN, normalize_all
from tripmill.operators.summarize import compare_summaries, conform_summary, summarize
from tripmill.plans.inputs import trips
from tripmill.plans.trip_queries import quarantined_rows
from tripmill.sources.tables import CORRECTION_TABLES, read_table, trip_tables
from tripmill.sources.warehouse import TripWarehouse, import_summaries, merge_summaries
from tripmill.workspace import new_run_dir


def _warehouse(spark: SparkSession, label: str) -> TripWarehouse:
    return TripWarehouse(spark, new_run_dir(spark, label))


def _write_report(spark: SparkSession, wh: TripWarehouse, outcomes, name: str = "load_report") -> None:
    report_frame(spark, outcomes).write.mode("append").parquet(f"{wh.root}/{name}")


def cleaned_trip_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned-trip table from all trip files and read it back."""
    wh = _warehouse(spark, "cleaned_trip_write")
    load_trip_files(spark, trips(spark, base_dir), wh, "replace")
    return wh.read_trips()


def summary_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the monthly summary table from all trip files and read it back."""
    wh = _warehouse(spark, "summary_write")
    load_trip_files(spark, trips(spark, base_dir), wh, "replace")
    return wh.read_summary()


def trip_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every trip file in one re-runnable run; return the summary table.

    The per-file report (loaded, empty or failed, with a reason) is written
    next to the tables as ``load_report``.
    """
    wh = _warehouse(spark, "trip_batch_load")
    outcomes = load_trip_files(spark, trips(spark, base_dir), wh, "replace")
    _write_report(spark, wh, outcomes)
    return wh.read_summary()


def trip_file_reload(
    spark: SparkSession, base_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Load every file, then reload ``files`` (all files when None) into the same
    tables; return the summary table, which must equal the full load's."""
    wh = _warehouse(spark, "trip_file_reload")
    all_trips = trips(spark, base_dir)
    load_trip_files(spark, all_trips, wh, "replace")
    chosen = all_trips if files is None else all_trips.where(F.col(FILE_COLUMN).isin(list(files)))
    outcomes = load_trip_files(spark, chosen, wh, "replace")
    _write_report(spark, wh, outcomes, "reload_report")
    return wh.read_summary()


def reload_corrections(spark: SparkSession, corrected: DataFrame, wh: TripWarehouse) -> DataFrame:
    """Replace the stored trips of every file in ``corrected``; return each period's summary before and after.

    Only the files' own partitions and the summaries of their periods are written, so a second
    reload leaves both tables as they are.
    """
    before = f"{new_run_dir(spark, 'summary_before')}/summary"
    wh.read_summary().write.parquet(before)
    _write_report(spark, wh, load_trip_files(spark, corrected, wh, "replace"), "reload_report")
    return compare_summaries(spark.read.schema(SUMMARY_SCHEMA).parquet(before), wh.read_summary())


def reload_after_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every trip file, then the corrected ones, and report what changed in each period."""
    wh = _warehouse(spark, "reload_after_correction")
    load_trip_files(spark, trips(spark, base_dir), wh, "replace")
    return reload_corrections(spark, normalize_all(trip_tables(spark, base_dir, CORRECTION_TABLES)), wh)


def archive_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the batch job on every Parquet file of the archive; one row for each with its outcome and figures.

    The outcomes, with a reason for each failed file, are also written as ``load_report``.
    """
    wh = _warehouse(spark, "archive_file_load")
    path = F.col("path")
    archived = read_table(spark, base_dir, "bucket_files").where(path.startswith(LAYOUT.archive) & path.endswith(".parquet"))
    load_file_contents(spark, archived, wh).write.parquet(f"{wh.root}/load_report")
    return spark.read.parquet(f"{wh.root}/load_report").drop("reason")


def trip_append_rerun(spark: SparkSession, base_dir: str, runs: int = 2) -> DataFrame:
    """Append behaviour: every file loaded ``runs`` times, each run
    appending its trips and one summary row per file."""
    wh = _warehouse(spark, "trip_append_rerun")
    all_trips = trips(spark, base_dir)
    for _ in range(runs):
        load_trip_files(spark, all_trips, wh, "append")
    return wh.read_summary()


def largest_file(all_trips: DataFrame) -> str:
    """The file with the most rows (ties to the smaller name)."""
    row = (
        all_trips.groupBy(FILE_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(FILE_COLUMN))
        .first()
    )
    return row[FILE_COLUMN]


def monthly_file_job(
    spark: SparkSession, base_dir: str, file_name: str | None = None
) -> DataFrame:
    """The one-file job on ``file_name`` (by default the largest file):
    append its cleaned trips and its summary row; return that summary."""
    all_trips = trips(spark, base_dir)
    name = file_name or largest_file(all_trips)
    wh = _warehouse(spark, "monthly_file_job")
    run_monthly_file(spark, all_trips.where(F.col(FILE_COLUMN) == name), name, wh)
    return wh.read_summary()


def summary_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge freshly computed monthly summaries into the stored summary table.

    The stored table is first written from ``trip_summaries`` into the store
    layout; the fresh rows then replace every stored row of their period, and
    the other periods keep theirs. Merging twice gives the same table.
    """
    wh = _warehouse(spark, "summary_upsert_merge")
    import_summaries(wh, read_table(spark, base_dir, "trip_summaries"))
    fresh = conform_summary(summarize(cleaning.clean(trips(spark, base_dir))))
    merge_summaries(wh, fresh)
    return wh.read_summary()


QUARANTINE_COLUMNS = (
    FILE_COLUMN, "reason", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "fare_amount", "total_amount",
)


def rejected_trip_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every dropped trip row, tagged with the first rule it fails, as its
    own table partitioned by reason; return the table read back."""
    path = f"{new_run_dir(spark, 'rejected_trip_quarantine')}/quarantine"
    rows = quarantined_rows(spark, base_dir)
    rows.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*QUARANTINE_COLUMNS)

