"""Jobs over small tables with results known by hand. All trips, messages and summaries are made up."""

import datetime as dt

import pytest

from tripmill.plans import load_queries, serving_queries, trip_queries

JAN, FEB = "tripdata_2024-01.parquet", "tripdata_2024-02.parquet"
SUMMARIES = "year int, month int, taxi_type string, total_trips long, avg_distance double, avg_fare double, total_revenue double, max_distance double, min_distance double"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Ten yellow trips of January with distances 1 to 10, one green trip of February, and one that no rule lets pass."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def trip(month, file, miles, pickup_zone, dropoff_zone):
        start = dt.datetime(2024, month, 9, 8)
        return (start, start + dt.timedelta(minutes=6), 1.0, miles, 10 * miles, 10 * miles + 1, pickup_zone, dropoff_zone, file)

    yellow = [trip(1, f"yellow_{JAN}", float(i), i % 3, i % 2) for i in range(1, 11)] + [trip(1, f"yellow_{JAN}", -50.0, 99, 99)]
    for kind, prefix, rows in (("yellow", "tpep", yellow), ("green", "lpep", [trip(2, f"green_{FEB}", 4.0, 7, 7)])):
        columns = f"{prefix}_pickup_datetime timestamp_ntz, {prefix}_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, fare_amount double, total_amount double, PULocationID long, DOLocationID long, source_file string"
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{kind}_trips.parquet")
    return folder


def test_quantiles_are_values_of_the_data(spark, tables):
    got = {r.taxi_type: tuple(r)[3:] for r in trip_queries.distance_fare_quantiles(spark, tables).collect()}
    assert got == {"yellow": (5.0, 9.0, 50.0, 90.0), "green": (4.0, 4.0, 40.0, 40.0)}


def test_zone_pairs_count_once(spark, tables):
    assert {r.taxi_type: r.zone_pairs for r in trip_queries.zone_pair_distinct_approx(spark, tables).collect()} == {"yellow": 6, "green": 1}


def test_repeated_trips_meet_before_they_are_compared(spark, tmp_path, monkeypatch, capsys):
    nan, file = float("nan"), f"yellow_{JAN}"
    rows = [(1, 0.0, file), (1, -0.0, file), (1, nan, file), (1, nan, file), (None, 2.0, file), (None, 2.0, file), (2, None, file), (2, 2.0, file), (2, 2.0, None)]
    for kind in ("yellow", "green"):
        spark.createDataFrame(rows if kind == "yellow" else [], "zone long, miles double, source_file string").write.parquet(f"{tmp_path}/{kind}_trips.parquet")
    monkeypatch.setattr(trip_queries, "ROWS_IN_PARTITION", 4)
    report = trip_queries.duplicate_trip_report(spark, str(tmp_path))
    assert {tuple(r) for r in report.collect()} == {(file, 8, 5, 3), (None, 1, 1, 0)}
    trip_queries.duplicate_trip_report(spark, str(tmp_path)).explain()
    # Nothing is grouped in the tasks that read the files: the rows are dealt out first.
    yellow = capsys.readouterr().out.split("FileScan")[0]
    assert ", 3), REPARTITION_BY_NUM" in yellow[yellow.rindex("HashAggregate") :]


def test_fresh_summaries_replace_stored_ones_of_their_period(spark, tables):
    stored = [(2024, 1, "yellow", 3, 1.0, 1.0, 1.0, 1.0, 1.0), (2024, 1, "yellow", 4, 1.0, 1.0, 1.0, 1.0, 1.0), (2024, 1, "green", 5, None, None, None, None, None), (2023, 12, "yellow", 6, 2.0, 2.0, 2.0, 2.0, 2.0)]
    spark.createDataFrame(stored, SUMMARIES).write.parquet(f"{tables}/trip_summaries.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in load_queries.summary_upsert_merge(spark, tables).collect()}
    assert got == {
        (2024, 1, "yellow"): (10, 5.5, 55.0, 560.0, 10.0, 1.0),
        (2024, 2, "green"): (1, 4.0, 40.0, 41.0, 4.0, 4.0),
        (2024, 1, "green"): (5, None, None, None, None, None),
        (2023, 12, "yellow"): (6, 2.0, 2.0, 2.0, 2.0, 2.0),
    }


def test_only_runnable_messages_announce_a_path(spark, tmp_path):
    def at(minute):
        return dt.datetime(2024, 5, 1, 10, minute)

    bodies = [('{"input_path": "raw/a.parquet"}', 3), ('{"input_path": "raw/b.parquet"}', 4), ('{"input_path": "raw/a.parquet", "n": 1}', 1), ('{"input_path": "raw/a.parquet"', 9), ('{"other": 1}', 5), ("", 6)]
    rows = [(f"queue/{i}.json", body, at(minute)) for i, (body, minute) in enumerate(bodies)] + [("queue/notes.txt", '{"input_path": "raw/b.parquet"}', at(0))]
    spark.createDataFrame(rows, "message_key string, body string, arrived_at timestamp_ntz").write.parquet(f"{tmp_path}/trip_messages.parquet")
    got = {tuple(r) for r in serving_queries.message_path_rollup(spark, str(tmp_path)).collect()}
    assert got == {("raw/a.parquet", 2, at(1), at(3)), ("raw/b.parquet", 1, at(4), at(4))}
