"""Zone flows and request latency on the small tables and on rows with known results."""

import datetime as dt

from pyspark.sql import functions as F

from tripmill.contract import SUMMARY_KEYS
from tripmill.plans import serving_queries, trip_queries


def test_flows_add_up_to_the_monthly_trips(spark, sf001):
    flows = trip_queries.zone_flow_matrix(spark, sf001).cache()
    sums = flows.groupBy(*SUMMARY_KEYS).agg(F.sum("trips").alias("total_trips"), F.count("*").alias("n"), F.max("rank").alias("last"))
    months = trip_queries.monthly_trip_summary(spark, sf001).select(*SUMMARY_KEYS, "total_trips")
    assert sums.select(*SUMMARY_KEYS, "total_trips").exceptAll(months).count() == 0
    assert sums.count() == months.count() and sums.where("n <> last").count() == 0


def test_latency_counts_from_the_first_trigger(spark, tmp_path):
    def at(seconds):
        return dt.datetime(2024, 3, 10, 1, 59) + dt.timedelta(seconds=seconds)

    rows = [
        (1, at(0), "ready"), (1, at(10.75), "processing_triggered"), (1, at(20), "processing_triggered"), (1, at(71.25), "ready"), (1, at(90), "ready"),
        (2, at(5), "processing_triggered"), (2, at(5), "ready"), (3, at(5), "processing_triggered"), (4, at(5), "ready"),
        (None, at(5), "processing_triggered"), (5, None, "processing_triggered"), (3, at(9), None),
    ]
    spark.createDataFrame(rows, "request_id long, answered_at timestamp_ntz, status string").write.parquet(f"{tmp_path}/request_answers.parquet")
    got = {r.request_id: (r.triggered_at, r.ready_at, r.latency_seconds) for r in serving_queries.request_latency(spark, str(tmp_path)).collect()}
    assert got == {1: (at(10.75), at(71.25), 60.5), 2: (at(5), at(5), 0.0), 3: (at(5), None, None)}
