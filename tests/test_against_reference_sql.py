"""Every job that has reference SQL gives the same rows as DuckDB running it.

Run over the sf0.01 tables and over the small tables with nulls, repeated rows
and repeated keys.
"""

import os

import duckdb
import pytest

from conftest import data_root, sorted_rows
from tripmill.plans import load_queries as lq
from tripmill.plans import serving_queries as sv
from tripmill.plans import serving_sql as ss
from tripmill.plans import trip_queries as tq
from tripmill.plans import trip_sql as ts

CASES = [
    (tq.monthly_trip_summary, ts.MONTHLY_TRIP_SUMMARY_SQL),
    (tq.trip_count_by_period, ts.TRIP_COUNT_BY_PERIOD_SQL),
    (tq.mean_distance_by_period, ts.MEAN_DISTANCE_BY_PERIOD_SQL),
    (tq.mean_fare_by_period, ts.MEAN_FARE_BY_PERIOD_SQL),
    (tq.revenue_by_period, ts.REVENUE_BY_PERIOD_SQL),
    (tq.distance_range_by_period, ts.DISTANCE_RANGE_BY_PERIOD_SQL),
    (tq.hourly_pickup_profile, ts.HOURLY_PICKUP_PROFILE_SQL),
    (tq.yearly_rollup, ts.YEARLY_ROLLUP_SQL),
    (tq.month_over_month_change, ts.MONTH_OVER_MONTH_CHANGE_SQL),
    (tq.pickup_zone_topk, ts.PICKUP_ZONE_TOPK_SQL),
    (tq.trip_file_scan, ts.TRIP_FILE_SCAN_SQL),
    (tq.mixed_schema_union, ts.MIXED_SCHEMA_UNION_SQL),
    (tq.taxi_type_tag, ts.TAXI_TYPE_TAG_SQL),
    (tq.file_period_parse, ts.FILE_PERIOD_PARSE_SQL),
    (tq.trip_column_resolve, ts.TRIP_COLUMN_RESOLVE_SQL),
    (tq.required_column_check, ts.REQUIRED_COLUMN_CHECK_SQL),
    (tq.passenger_default_column, ts.PASSENGER_DEFAULT_COLUMN_SQL),
    (tq.pickup_period_columns, ts.PICKUP_PERIOD_COLUMNS_SQL),
    (tq.trip_duration_minutes, ts.TRIP_DURATION_MINUTES_SQL),
    (tq.pickup_hour_column, ts.PICKUP_HOUR_COLUMN_SQL),
    (tq.passenger_count_fill, ts.PASSENGER_COUNT_FILL_SQL),
    (tq.in_period_filter, ts.IN_PERIOD_FILTER_SQL),
    (tq.duration_rule_filter, ts.DURATION_RULE_FILTER_SQL),
    (tq.distance_rule_filter, ts.DISTANCE_RULE_FILTER_SQL),
    (tq.fare_rule_filter, ts.FARE_RULE_FILTER_SQL),
    (tq.total_rule_filter, ts.TOTAL_RULE_FILTER_SQL),
    (tq.data_quality_by_file, ts.DATA_QUALITY_BY_FILE_SQL),
    (tq.late_trip_report, ts.LATE_TRIP_REPORT_SQL),
    (tq.duplicate_trip_report, ts.DUPLICATE_TRIP_REPORT_SQL),
    (tq.trips_underway_peak, ts.TRIPS_UNDERWAY_PEAK_SQL),
    (lq.reload_after_correction, ts.RELOAD_AFTER_CORRECTION_SQL),
    (sv.layer_coverage_audit, ss.LAYER_COVERAGE_SQL),
    (tq.quarantined_rows, ts.REJECTED_TRIP_QUARANTINE_SQL),
    (sv.archive_file_name, ss.ARCHIVE_FILE_NAME_SQL),
    (sv.storage_keys, ss.STORAGE_KEYS_SQL),
    (sv.request_availability, ss.REQUEST_AVAILABILITY_SQL),
    (sv.details_json, ss.DETAILS_JSON_SQL),
    (sv.request_status_resolve, ss.REQUEST_STATUS_RESOLVE_SQL),
    (sv.backfill_plan, ss.BACKFILL_PLAN_SQL),
    (sv.request_demand, ss.REQUEST_DEMAND_SQL),
    (sv.kpi_dashboard_feed, ss.KPI_DASHBOARD_FEED_SQL),
    (sv.summary_partition_read, ss.SUMMARY_PARTITION_READ_SQL),
    (sv.stored_summary_conflicts, ss.STORED_SUMMARY_CONFLICTS_SQL),
    (sv.output_without_metrics, ss.OUTPUT_WITHOUT_METRICS_SQL),
    (sv.summary_preview, ss.SUMMARY_PREVIEW_SQL),
    (sv.one_summary_per_period, ss.ONE_SUMMARY_PER_PERIOD_SQL),
    (sv.kpi_formatting, ss.KPI_FORMATTING_SQL),
    (sv.metrics_long_form, ss.METRICS_LONG_FORM_SQL),
    (sv.metric_record_project, ss.METRIC_RECORD_PROJECT_SQL),
    (sv.store_listing, ss.STORE_LISTING_SQL),
    (sv.queue_message_read, ss.QUEUE_MESSAGE_READ_SQL),
]

DATASETS = ["sf0.01", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = str(data_root() / request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, _duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    folder, con = dataset
    df = job(spark, folder)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert sorted_rows(df.collect()) == sorted_rows(expected.fetchall())
