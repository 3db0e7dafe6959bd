"""Read-only jobs of the serving side: requests, the store listing, the stored
summary table and the queue.

These answer "what would the dashboard show" for every request at once, and
audit the stored summaries and the queue. None of them writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.contract import SUMMARY_KEYS, SUMMARY_METRICS
from tripmill.functions.formatting import kpi_texts
from tripmill.functions.messages import triage_columns
from tripmill.functions.trips import whole_second_gap
from tripmill.operators import requests as req
from tripmill.operators.summarize import metric_record, metrics_long, one_per_key, preview
from tripmill.sources.queue import messages_only
from tripmill.sources.store import layer_coverage
from tripmill.sources.store import store_listing as listing_of
from tripmill.sources.tables import read_table
from tripmill.sources.warehouse import TripWarehouse, import_summaries
from tripmill.workspace import new_run_dir


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_requests")


def _objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_objects")


def _summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_summaries")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_messages")


# ---------------------------------------------------------------- request keys


def archive_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly trip file name each request asks for."""
    keys = req.with_storage_keys(_requests(spark, base_dir))
    return keys.select("request_id", "file_name")


def storage_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's archive key, raw key and output prefix."""
    keys = req.with_storage_keys(_requests(spark, base_dir))
    return keys.select("request_id", "archive_key", "raw_key", "output_prefix")


def _answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.answer_requests(
        _requests(spark, base_dir), _objects(spark, base_dir), _summaries(spark, base_dir)
    )


AVAILABILITY_COLUMNS = (
    "year", "month", "taxi_type", "file_name", "archive_key", "raw_key", "output_prefix",
    "archive_exists", "output_exists",
)


def request_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: file name, store keys and whether archive and output exist."""
    return _answers(spark, base_dir).select("request_id", *AVAILABILITY_COLUMNS)


def details_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's availability record as compact JSON, null fields kept."""
    record = F.struct(*AVAILABILITY_COLUMNS)
    return _answers(spark, base_dir).select(
        "request_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("details")
    )


def request_status_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's status and, when ready, its metric record; no side effects."""
    return _answers(spark, base_dir).select(
        "request_id", "status", req.metrics_struct().alias("metrics")
    )


def request_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request answered: keys, status, message, flags and served metrics."""
    return _answers(spark, base_dir).select(
        "request_id", *SUMMARY_KEYS, "status", "message", "archive_exists", "output_exists",
        *SUMMARY_METRICS,
    )


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested files that are archived but have no output yet, once each."""
    answers = req.key_availability(
        req.request_keys(_requests(spark, base_dir)), _objects(spark, base_dir)
    )
    return req.backfill_plan(answers)


def request_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often, by how many users and when each month and type was requested."""
    return req.request_demand(_requests(spark, base_dir))


def kpi_dashboard_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six formatted KPI values of every ready request that has metrics."""
    answers = _answers(spark, base_dir).where(F.col("has_metrics"))
    return answers.select("request_id", *kpi_texts())


# ---------------------------------------------------------------- stored summaries


def summary_partition_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored summary rows of every requested key, with the real key values.

    The summary lies in the store as it does after a load, partitioned by the keys, and only requested partitions are read.
    """
    wh = TripWarehouse(spark, new_run_dir(spark, "summary_partition_read"))
    import_summaries(wh, _summaries(spark, base_dir))
    return req.requested_summaries(_requests(spark, base_dir), wh.read_summary()).select(*SUMMARY_KEYS, *SUMMARY_METRICS)


def stored_summary_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that hold more than one stored summary row, with how many versions.

    Identical rows collapse in a first aggregate, so the per-key step counts
    versions without a distinct aggregate over whole groups.
    """
    all_cols = [*SUMMARY_KEYS, *SUMMARY_METRICS]
    versions = _summaries(spark, base_dir).groupBy(*all_cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*SUMMARY_KEYS).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("total_trips").alias("min_total_trips"),
        F.max("total_trips").alias("max_total_trips"),
    )
    return per_key.where(F.col("rows") >= 2)


# Output partition key 'output/taxis/year=Y/month=M/taxi_type=T/' followed by at least one character.
OUTPUT_PARTITION_PATTERN = r"^output/taxis/year=([0-9]+)/month=([0-9]+)/taxi_type=([^/]*)/.+$"


def output_without_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output partitions present in the store that carry no summary row."""
    objects = _objects(spark, base_dir)
    path = F.col("path")
    parts = objects.where(path.rlike(OUTPUT_PARTITION_PATTERN)).select(
        F.regexp_extract(path, OUTPUT_PARTITION_PATTERN, 1).try_cast("int").alias("year"),
        F.regexp_extract(path, OUTPUT_PARTITION_PATTERN, 2).try_cast("int").alias("month"),
        F.regexp_extract(path, OUTPUT_PARTITION_PATTERN, 3).alias("taxi_type"),
    )
    partitions = parts.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("objects"))
    return partitions.join(_summaries(spark, base_dir), list(SUMMARY_KEYS), "left_anti")


def summary_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten stored summary rows per key, best first, numbered."""
    return preview(_summaries(spark, base_dir))


def one_summary_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored summary row per key: most trips, then the larger metrics."""
    return one_per_key(_summaries(spark, base_dir))


def kpi_formatting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display text of every stored summary row's six metrics."""
    return _summaries(spark, base_dir).select(*SUMMARY_KEYS, *kpi_texts())


def metrics_long_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four chartable (metric, value) rows per key of the chosen summary row."""
    return metrics_long(one_per_key(_summaries(spark, base_dir)))


def metric_record_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored summary row as the nine-field record served to callers."""
    return metric_record(_summaries(spark, base_dir))


# ---------------------------------------------------------------- store and queue


def store_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files of the store with their layer and base name; directory keys skipped."""
    return listing_of(_objects(spark, base_dir))


def queue_message_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue objects that are JSON messages, with their text."""
    return messages_only(_messages(spark, base_dir)).select("message_key", "body", "arrived_at")


def message_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's action (run, skipped or invalid) and the path it names."""
    msgs = messages_only(_messages(spark, base_dir))
    return msgs.select("message_key", *[c.alias(n) for n, c in triage_columns("body").items()])


def message_path_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each file path was announced by a runnable message, and when."""
    msgs = messages_only(_messages(spark, base_dir)).withColumns(triage_columns("body"))
    runnable = msgs.where(F.col("action") == "run")
    return runnable.groupBy("input_path").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def request_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each request waited from its first ``processing_triggered`` answer to the next ``ready`` one."""
    answers = read_table(spark, base_dir, "request_answers").where(
        F.col("request_id").isNotNull() & F.col("answered_at").isNotNull()
    )
    triggered = (
        answers.where(F.col("status") == "processing_triggered")
        .groupBy("request_id")
        .agg(F.min("answered_at").alias("triggered_at"))
    )
    ready = answers.where(F.col("status") == "ready").select(F.col("request_id").alias("_id"), F.col("answered_at").alias("_at")).distinct()
    later = (F.col("request_id") == F.col("_id")) & (F.col("_at") >= F.col("triggered_at"))
    first = triggered.join(ready, later, "left").groupBy("request_id", "triggered_at").agg(F.min("_at").alias("ready_at"))

    def fraction(ts: str) -> Column:
        return F.date_part(F.lit("SECOND"), F.col(ts)).cast("double") - F.second(ts)

    waited = whole_second_gap("triggered_at", "ready_at") + (fraction("ready_at") - fraction("triggered_at"))
    return first.withColumn("latency_seconds", F.round(waited, 6))


def layer_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which layers of the store hold each month and taxi type, to find months never processed or half written."""
    return layer_coverage(read_table(spark, base_dir, "store_objects"))
