"""Carries a table's own columns past steps that add columns, whatever either are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A top-level column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns with ``text``, and all columns but the text once more in the struct ``others``."""
    return docs.select(*used, "text", F.struct(*(quoted(c) for c in docs.columns if c != "text")).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`packed` put away, as they were; what was added since goes."""
    return rows.select(*(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns))
