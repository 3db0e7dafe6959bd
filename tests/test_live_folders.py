"""Live folders, files named again and again, and how the tables are laid out. All trips and messages are made up."""

import json
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from conftest import data_root
from test_file_contents import made_up_trips
from tripmill.plans import serving_queries
from tripmill.sources.warehouse import TripWarehouse

DRAIN = {"availableNow": True}


def put(path, content):
    """Writes a file under another name first, so that no stream sees half of it."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.with_name(f"_{path.name}").write_bytes(content)
    os.rename(path.with_name(f"_{path.name}"), path)


def counted_loads(monkeypatch, module):
    """Counts the files that the module loads from here on."""
    loads, run = Counter(), module.run_files

    def count(spark, files, *rest):
        loads.update(files)
        return run(spark, files, *rest)

    monkeypatch.setattr(module, "run_files", count)
    return loads


def test_partitions_get_few_files_and_a_hot_one_several(spark, scratch_dir):
    one = made_up_trips(spark, {"yellow_2024-01": 1}).withColumns({"taxi_type": F.lit("yellow"), "year": F.lit(2024)})
    mixed = spark.range(0, 200_000, 1, 200).select(F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 10).cast("int").alias("month"), F.rand(1).alias("tip"), F.rand(2).alias("tolls"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        TripWarehouse(spark, scratch_dir).write_trips(mixed.crossJoin(F.broadcast(one)), "append")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {p.name: len(list(p.glob("*.parquet"))) for p in Path(scratch_dir).glob("processed/taxis/*/*/*")}
    assert set(files) == {"month=1", "month=8", "month=9"}
    # 200 tasks that each wrote what they read would leave 600 files.
    assert files["month=1"] > 2 and sum(files.values()) < 20


def test_requests_prune_the_stored_summary(spark):
    plan = serving_queries.summary_partition_read(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
