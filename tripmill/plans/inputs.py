"""Shared inputs of the trip jobs: the normalised and the cleaned trip frames.

Every job starts from lazy scans of the trip tables, so whatever columns and
filters a job needs are pushed into the Parquet readers by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.contract import TAXI, TripContract
from tripmill.operators.clean import clean
from tripmill.operators.normalize import normalize_all
from tripmill.sources.tables import trip_tables

CANONICAL_TRIP_COLUMNS = (
    "source_file",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "total_amount",
)


def trips(spark: SparkSession, base_dir: str, contract: TripContract = TAXI) -> DataFrame:
    """Every trip row of every table in canonical shape, other columns kept."""
    return normalize_all(trip_tables(spark, base_dir), contract)


def cleaned_trips(spark: SparkSession, base_dir: str, contract: TripContract = TAXI) -> DataFrame:
    """Survivors of the cleaning rules with their derived columns."""
    return clean(trips(spark, base_dir, contract), contract)
