"""Trip files loaded from their bytes, whole request cycles, and reloads of corrected files. All trips and requests are made up."""

import datetime as dt
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tripmill.operators.occupancy import underway_peak
from tripmill.plans import load_queries

START = dt.datetime(2024, 1, 5, 12)
BUCKET = "path string, modified_at timestamp_ntz, content binary"


def trip_file(n=3, prefix="tpep_", start=START, **changes):
    """Bytes of a trip file with ``n`` rows; a column changed to None is left out."""
    columns = {
        f"{prefix}pickup_datetime": [start] * n,
        f"{prefix}dropoff_datetime": [start + dt.timedelta(minutes=9)] * n,
        "Trip_Distance": [float(i + 1) for i in range(n)],
        "fare_amount": [10.0] * n,
        "total_amount": [12.5] * n,
        **changes,
    }
    file = io.BytesIO()
    pq.write_table(pa.table({k: v for k, v in columns.items() if v is not None}), file)
    return file.getvalue()


FILES = {
    "archive/taxis/yellow_tripdata_2024-01.parquet": trip_file(passenger_count=[None, 2, 0]),
    "archive/taxis/green_tripdata_2024-01.parquet": trip_file(prefix="lpep_", passenger_count=[float("nan"), 3.0, None]),
    "archive/taxis/yellow_tripdata_2024-02.parquet": trip_file(),
    "archive/taxis/yellow_tripdata_2024-03.parquet": trip_file(n=0),
    "archive/taxis/yellow_tripdata_2024-04.parquet": trip_file(start=START.replace(month=4), Trip_Distance=None),
    "archive/taxis/yellow_tripdata_2024-05.parquet": trip_file(n=50_000, start=START.replace(month=5))[:-900],
    "archive/taxis/yellow_tripdata_2024-06.parquet": b"",
    "archive/taxis/yellow_tripdata_24.parquet": trip_file(),
    "archive/taxis/yellow_tripdata_2024-07.parquet": trip_file(start=START.replace(month=7)),
    "archive/taxis/README.txt": b"text",
    "raw/taxis/yellow_tripdata_2024-01.parquet": b"an older copy",
    "output/taxis/year=2024/month=7/taxi_type=yellow/part-0.parquet": b"x",
}


@pytest.fixture()
def bucket(spark, tmp_path):
    spark.createDataFrame([(p, START, c) for p, c in FILES.items()], BUCKET).write.parquet(f"{tmp_path}/bucket_files.parquet")
    return tmp_path


def test_bad_files_do_not_stop_the_others(spark, bucket):
    rows = {r.path[len("archive/taxis/") :]: r for r in load_queries.archive_file_load(spark, str(bucket)).collect()}
    status = {"2024-01": "loaded", "2024-02": "empty", "2024-03": "empty", "2024-04": "failed", "2024-05": "failed", "2024-06": "failed", "24": "failed", "2024-07": "loaded"}
    assert {n: r.status for n, r in rows.items()} == {"green_tripdata_2024-01.parquet": "loaded", **{f"yellow_tripdata_{k}.parquet": v for k, v in status.items()}}
    good = rows["yellow_tripdata_2024-01.parquet"]
    assert tuple(good)[2:] == (2024, 1, "yellow", 3, 2.0, 10.0, 37.5, 3.0, 1.0, 3.0)
    assert rows["green_tripdata_2024-01.parquet"].passengers == 5.0 and rows["yellow_tripdata_2024-07.parquet"].passengers == 3.0
    assert rows["yellow_tripdata_24.parquet"].year is None and rows["yellow_tripdata_2024-05.parquet"].total_trips is None


TRIPS = "source_file string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, fare_amount double, total_amount double"


def made_up_trips(spark, counts):
    """``counts``: trips by file name; each trip lies in the month of its file, or before it for a negative count."""
    rows = []
    for name, n in counts.items():
        start = dt.datetime(2024, int(name[-2:]), 3) if n > 0 else dt.datetime(2023, 1, 1)
        rows += [(f"{name}.parquet", start, start + dt.timedelta(minutes=5), 1.0, 2.0, 10.0, 11.1)] * abs(n)
    return spark.createDataFrame(rows, TRIPS)


def test_trips_that_touch_do_not_overlap(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    spans = [(0, 10), (10, 20), (10, 20), (19.5, 3000), (130, 140), (130, 140), (2999, 3001), (2999, 3001), (2999, 3001), (3000, 3002)]
    trips = spark.createDataFrame([("a", at(a), at(b)) for a, b in spans] + [("b", at(1), at(2))], "kind string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {r.kind: (r.peak_trips, r.peak_at) for r in underway_peak(trips, ["kind"]).collect()}
    assert got == {"a": (4, at(2999)), "b": (1, at(1))}
    assert underway_peak(trips.where(F.lit(False)), ["kind"]).count() == 0
