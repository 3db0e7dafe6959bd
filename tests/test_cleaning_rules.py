"""Cleaning and summary semantics on hand-built rows, one per edge case."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripmill.operators.clean import clean, rejected
from tripmill.operators.normalize import MissingColumnsError, normalize, resolve_columns
from tripmill.operators.summarize import summarize

YELLOW = (
    "source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, fare_amount double, total_amount double"
)
FILE = "yellow_tripdata_2024-01.parquet"
NAN = float("nan")


def ts(text):
    return datetime.fromisoformat(text) if text else None


# (id, pickup, dropoff, passengers, distance, fare, total, expected reason or None)
EDGE_ROWS = [
    (1, "2024-01-15 08:00:00", "2024-01-15 08:30:00", 2.0, 5.0, 20.0, 25.0, None),
    (2, "2024-01-01 00:00:00", "2024-01-01 00:01:30", None, 0.5, 3.0, 4.0, None),
    (3, "2024-01-31 23:59:59", "2024-02-01 00:09:59", 0.0, 99.5, 250.0, 300.0, None),
    (4, "2024-01-10 10:00:00.900000", "2024-01-10 10:00:01.100000", NAN, 1.0, 7.0, 1.0, None),
    (5, "2023-12-31 23:59:59", "2024-01-01 00:10:00", 1.0, 1.0, 5.0, 6.0, "period"),
    (6, "2024-02-01 00:00:00", "2024-02-01 00:10:00", 1.0, 1.0, 5.0, 6.0, "period"),
    (7, "2023-01-15 08:00:00", "2023-01-15 08:10:00", 1.0, 1.0, 5.0, 6.0, "period"),
    (8, None, "2024-01-15 08:10:00", 1.0, 1.0, 5.0, 6.0, "period"),
    (9, "2024-01-10 10:00:00.100000", "2024-01-10 10:00:00.900000", 1.0, 1.0, 5.0, 6.0, "duration"),
    (10, "2024-01-15 08:10:00", "2024-01-15 08:00:00", 1.0, 1.0, 5.0, 6.0, "duration"),
    (11, "2024-01-15 08:00:00", None, 1.0, 1.0, 5.0, 6.0, "duration"),
    (12, "2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.0, 0.0, 5.0, 6.0, "distance"),
    (13, "2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.0, 100.0, 5.0, 6.0, "distance"),
    (14, "2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.0, NAN, 5.0, 6.0, "distance"),
    (15, "2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.0, 1.0, 0.0, 6.0, "fare"),
    (16, "2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.0, 1.0, None, 6.0, "fare"),
    (17, "2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.0, 1.0, 5.0, -1.0, "total"),
]


@pytest.fixture(scope="module")
def edge_frame(spark):
    rows = [(FILE, ts(p), ts(d), n, dist, fare, tot) for _, p, d, n, dist, fare, tot, _ in EDGE_ROWS]
    return normalize(spark.createDataFrame(rows, YELLOW))


def test_survivors_and_their_derived_columns(edge_frame):
    kept = clean(edge_frame).orderBy("pickup_datetime").collect()
    assert [r.trip_distance for r in kept] == [0.5, 1.0, 5.0, 99.5]
    by_distance = {r.trip_distance: r for r in kept}
    assert by_distance[5.0].trip_duration == 30.0 and by_distance[5.0].pickup_hour == 8
    assert by_distance[0.5].trip_duration == 1.5 and by_distance[0.5].passenger_count == 1.0
    assert by_distance[99.5].trip_duration == 10.0 and by_distance[99.5].passenger_count == 0.0
    assert by_distance[99.5].pickup_hour == 23
    assert by_distance[1.0].trip_duration == pytest.approx(1 / 60)
    assert by_distance[1.0].passenger_count == 1.0
    assert {(r.taxi_type, r.year, r.month) for r in kept} == {("yellow", 2024, 1)}


def test_first_failed_rule(edge_frame):
    got = sorted(r.reason for r in rejected(edge_frame).collect())
    want = sorted(reason for *_, reason in EDGE_ROWS if reason)
    assert got == want
    assert rejected(edge_frame).count() + clean(edge_frame).count() == len(EDGE_ROWS)


def test_edge_summary(edge_frame):
    (row,) = summarize(clean(edge_frame)).collect()
    assert row.total_trips == 4
    assert row.avg_distance == 26.5
    assert row.avg_fare == 70.0
    assert row.total_revenue == 330.0
    assert (row.max_distance, row.min_distance) == (99.5, 0.5)


def test_nan_fare_survives_and_poisons_the_mean(spark):
    rows = [
        (FILE, ts("2024-01-15 08:00:00"), ts("2024-01-15 08:30:00"), 1.0, 5.0, NAN, 25.0),
        (FILE, ts("2024-01-15 09:00:00"), ts("2024-01-15 09:30:00"), 1.0, 5.0, 10.0, 25.0),
    ]
    (row,) = summarize(clean(normalize(spark.createDataFrame(rows, YELLOW)))).collect()
    assert row.total_trips == 2 and math.isnan(row.avg_fare)


@pytest.mark.parametrize(
    "name,taxi_type,period",
    [
        ("YELLOW_tripdata_2024-01.parquet", "yellow", (2024, 1)),
        ("green_yellow_2024-01_2024-02.parquet", "yellow", (2024, 1)),
        ("yellow/other_2024-01.parquet", "yellow", (2024, 1)),
        ("other_2024-01.parquet", "unknown", (2024, 1)),
        ("green_2024-13.parquet", "green", (2024, 13)),
        ("green_tripdata_2024-1.parquet", "green", (None, None)),
        ("Yellow_TripData_2024-04 (1).parquet", "yellow", (2024, 4)),
    ],
)
def test_file_name_facts(spark, name, taxi_type, period):
    from tripmill.functions.naming import has_period, period_of, taxi_type_of

    df = spark.createDataFrame([(name,)], "n string")
    y, m = period_of("n")
    row = df.select(taxi_type_of("n").alias("t"), y.alias("y"), m.alias("m"), has_period("n").alias("h")).first()
    assert row.t == taxi_type
    assert (row.y, row.m) == period
    assert row.h == (period[0] is not None)


def test_month_13_keeps_nothing(spark):
    rows = [("green_2024-13.parquet", ts("2024-01-15 08:00:00"), ts("2024-01-15 08:30:00"), 1.0, 5.0, 9.0, 25.0)]
    assert clean(normalize(spark.createDataFrame(rows, YELLOW))).count() == 0


def test_alias_resolution_is_per_file_and_case_insensitive():
    both = ["tpep_pickup_datetime", "LPEP_PICKUP_DATETIME", "Passenger_Count", "trip_distance"]
    resolved = resolve_columns(both)
    assert resolved["pickup_datetime"] == "tpep_pickup_datetime"
    assert resolved["passenger_count"] == "Passenger_Count"
    assert resolved["dropoff_datetime"] is None
    canonical_only = resolve_columns(["pickup_datetime", "dropoff_datetime"])
    assert canonical_only["pickup_datetime"] == "pickup_datetime"


def test_missing_fare_column_is_reported(spark):
    df = spark.createDataFrame(
        [(FILE, ts("2024-01-15 08:00:00"), ts("2024-01-15 08:30:00"), 5.0, 25.0)],
        "source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "trip_distance double, total_amount double",
    )
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        normalize(df)


def test_missing_passenger_column_defaults_to_one(spark):
    df = spark.createDataFrame(
        [(FILE, ts("2024-01-15 08:00:00"), ts("2024-01-15 08:30:00"), 5.0, 9.0, 25.0)],
        "source_file string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "trip_distance double, fare_amount double, total_amount double",
    )
    out = normalize(df)
    assert out.select("passenger_count").first()[0] == 1.0
    assert dict(out.dtypes)["passenger_count"] == "double"


def test_duration_ignores_session_zone_across_daylight_saving(spark):
    rows = [(
        "yellow_tripdata_2024-03.parquet",
        ts("2024-03-10 01:59:59.900000"),
        ts("2024-03-10 03:00:00.100000"),
        1.0, 1.0, 5.0, 6.0,
    )]
    (row,) = clean(normalize(spark.createDataFrame(rows, YELLOW))).select("trip_duration", "pickup_hour").collect()
    assert row.trip_duration == pytest.approx(3601 / 60)
    assert row.pickup_hour == 1


def test_whole_seconds_round_down_before_1970(spark):
    from tripmill.functions.trips import epoch_seconds

    df = spark.createDataFrame([(ts("1969-12-31 23:59:59.500000"),)], "t timestamp_ntz")
    assert df.select(epoch_seconds("t")).first()[0] == -1


def test_cleaning_is_idempotent(spark, sf001):
    from tripmill.plans.inputs import cleaned_trips

    once = cleaned_trips(spark, sf001)
    twice = clean(once.drop("taxi_type", "year", "month", "trip_duration", "pickup_hour"))
    assert once.count() == twice.count()
    total = once.agg(F.count(F.lit(1))).first()[0]
    summary_total = summarize(once).agg(F.sum("total_trips")).first()[0]
    assert total == summary_total
