"""Column expressions over file names and store keys.

A raw trip file carries its taxi type and its period in its name only, and the
store locates files and output partitions by key. Everything here is a plain
Spark ``Column`` so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.contract import LAYOUT, TAXI, StoreLayout, TripContract


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a key or path."""
    return F.substring_index(_col(path), "/", -1)


def taxi_type_of(name: Column | str, contract: TripContract = TAXI) -> Column:
    """'yellow' if the lower-cased name contains it, else 'green', else unknown."""
    lowered = F.lower(_col(name))
    out = None
    for label in contract.type_labels:
        cond = lowered.contains(label)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(contract.unknown_type))


def period_of(name: Column | str, contract: TripContract = TAXI) -> tuple[Column, Column]:
    """Year and month from the leftmost period match of a file name, null without one."""
    name = _col(name)
    year = F.regexp_extract(name, contract.period_pattern, 1).try_cast("int")
    month = F.regexp_extract(name, contract.period_pattern, 2).try_cast("int")
    return year, month


def has_period(name: Column | str, contract: TripContract = TAXI) -> Column:
    return F.coalesce(_col(name).rlike(contract.period_pattern), F.lit(False))


def monthly_file_name(year: Column | str, month: Column | str, taxi_type: Column | str) -> Column:
    """'<type>_tripdata_<year>-<month, two digits>.parquet'; null if any part is null."""
    return F.concat(
        _col(taxi_type),
        F.lit("_tripdata_"),
        _col(year).cast("string"),
        F.lit("-"),
        F.format_string("%02d", _col(month)),
        F.lit(".parquet"),
    )


def _all_present(*cols: Column) -> Column:
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    return cond


def archive_key(file_name: Column, layout: StoreLayout = LAYOUT) -> Column:
    return F.concat(F.lit(layout.archive), file_name)


def raw_key(file_name: Column, layout: StoreLayout = LAYOUT) -> Column:
    return F.concat(F.lit(layout.raw), file_name)


def output_prefix(
    year: Column | str, month: Column | str, taxi_type: Column | str, layout: StoreLayout = LAYOUT
) -> Column:
    """Summary partition prefix 'output/taxis/year=Y/month=M/taxi_type=T/', month unpadded."""
    return F.concat(
        F.lit(layout.output + "year="),
        _col(year).cast("string"),
        F.lit("/month="),
        _col(month).cast("string"),
        F.lit("/taxi_type="),
        _col(taxi_type),
        F.lit("/"),
    )


def storage_key_columns(
    year: Column | str = "year",
    month: Column | str = "month",
    taxi_type: Column | str = "taxi_type",
    layout: StoreLayout = LAYOUT,
) -> dict[str, Column]:
    """File name, archive key, raw key and output prefix; all null when a key part is null."""
    y, m, t = _col(year), _col(month), _col(taxi_type)
    present = _all_present(y, m, t)
    name = monthly_file_name(y, m, t)
    return {
        "file_name": F.when(present, name),
        "archive_key": F.when(present, archive_key(name, layout)),
        "raw_key": F.when(present, raw_key(name, layout)),
        "output_prefix": F.when(present, output_prefix(y, m, t, layout)),
    }
