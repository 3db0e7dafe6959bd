"""Tables that a job writes on its way and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.workspace import new_run_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back: later steps neither repeat its work nor depend on executors."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
