"""Where jobs put the tables and checkpoints they create.

Jobs that write (loads, quarantine, ledgers, stream checkpoints) need a folder
every executor can reach. The cluster names it in ``spark.checkpoint.dir``; it
is read from the session. Only if the session sets none does the session's
warehouse folder stand in, and it is then registered as the checkpoint folder
so that ``DataFrame.checkpoint()`` writes there too. On a cluster that is an error
if the warehouse lies on a local disk, where other machines would miss its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def warehouse_root(master: str, warehouse: str) -> str:
    """The folder for jobs inside the warehouse, if every executor of ``master`` can reach it."""
    on_local_disk = warehouse.startswith("file:") or ":/" not in warehouse
    if on_local_disk and not master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} may be local to one machine")
    return f"{warehouse.rstrip('/')}/_checkpoints"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/tripmill/{label}-{uuid.uuid4().hex[:12]}"
