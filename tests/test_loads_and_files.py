"""Writes: idempotent replace loads, append reruns, reloads that come out empty,
the one-file job, and raw files with differing schemas read in one run."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import sorted_rows
from tripmill.operators.clean import clean
from tripmill.operators.summarize import conform_summary, summarize
from tripmill.plans.inputs import trips
from tripmill.sources.files import read_trip_files


@pytest.fixture(scope="module")
def sf0001():
    from conftest import data_root

    return str(data_root() / "sf0.001")


def _expected_summary(spark, base):
    return sorted_rows(conform_summary(summarize(clean(trips(spark, base)))).collect())


def test_raw_files_with_differing_schemas(spark, sf0001, scratch_dir):
    """Files written per source_file with four schemas read back to the same summary."""
    yellow = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    green = spark.read.parquet(f"{sf0001}/green_trips.parquet")
    paths = []
    for frame in (yellow, green):
        for row in frame.select("source_file").distinct().collect():
            name = row.source_file
            part = frame.where(F.col("source_file") == name).drop("source_file")
            if "2024-02" in name:
                part = part.withColumn("passenger_count", F.col("passenger_count").try_cast("bigint"))
            if "2023-11" in name:
                part = part.drop("passenger_count")
            folder = os.path.join(scratch_dir, "raw", name.replace(" ", "_"))
            part.coalesce(1).write.parquet(folder)
            (file,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
            target = os.path.join(scratch_dir, "files", name)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.link(os.path.join(folder, file), target)
            paths.append(target)
    paths.append(os.path.join(scratch_dir, "files", "missing_2024-01.parquet"))
    raw, failures = read_trip_files(spark, paths)
    assert [p for p, _ in failures] == [paths[-1]]
    got = raw.groupBy("source_file").count().collect()
    assert sum(r["count"] for r in got) == yellow.count() + green.count()
    expected = _expected_summary(spark, sf0001)
    summary = sorted_rows(conform_summary(summarize(clean(raw))).collect())
    # Files without a passenger column default it to 1, which the summary does not use.
    assert summary == expected
