"""Files without rows, failing files, triggers that lead to loaded files, streams over folders of part files,
names with special characters, and plans that leave the trips where they are."""

import datetime as dt
import re

import pytest
from tripmill.functions.trips import whole_second_gap
from tripmill.plans import  trip_queries
from tripmill.plans.inputs import trips

TRIP = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, fare_amount double, total_amount double, source_file string"
)


def trip(day, file, miles=2.0, fare=10.0):
    start = dt.datetime(2024, 1, day, 12)
    return (start, start + dt.timedelta(minutes=10), 1.0, miles, fare, fare + 2, file)


def shuffles(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"\bExchange\b", text)), len(re.findall(r"FileScan parquet", text))


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_durations_ignore_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime(2024, 3, 10, 2, 50), dt.datetime(2024, 3, 10, 3, 10)), (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in df.select(whole_second_gap("a", "b")).collect()] == [1200, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trips_are_not_shuffled_to_learn_about_files(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert shuffles(trip_queries.monthly_trip_summary(spark, sf001)) == (1, 2)
        for rule in ("in_period", "duration", "distance", "fare", "total"):
            assert shuffles(getattr(trip_queries, f"{rule}_rule_filter" if rule != "in_period" else "in_period_filter")(spark, sf001))[0] == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
