"""What the trip jobs assume about their inputs and their store.

Two frozen value objects hold everything the jobs would otherwise hard-code:

* ``TripContract`` - how raw trip columns map to canonical ones, which are
  required, what a missing column defaults to, how a file name yields the taxi
  type and the period, and the validity bounds of the cleaning rules.
* ``StoreLayout`` - the folder prefixes of the object store: the archive of
  original monthly files, the raw landing folder, the queue of JSON messages
  and the two output tables.

Operators take them as parameters, so another feed with other column names or
another bucket layout needs a new value, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TripContract:
    # Canonical column -> stored names, in priority order. The first name that a
    # file has (compared without regard to case) supplies the column.
    aliases: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("pickup_datetime", ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime")),
        ("dropoff_datetime", ("tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff_datetime")),
        ("passenger_count", ("passenger_count",)),
        ("trip_distance", ("trip_distance",)),
        ("fare_amount", ("fare_amount",)),
        ("total_amount", ("total_amount",)),
    )
    # Columns a file must supply, in the order a report lists them.
    required: tuple[str, ...] = (
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    # Value given to an optional column that a file lacks, and to its null or NaN cells.
    defaults: tuple[tuple[str, float], ...] = (("passenger_count", 1.0),)
    # Canonical column types after normalisation.
    types: tuple[tuple[str, T.DataType], ...] = (
        ("pickup_datetime", T.TimestampNTZType()),
        ("dropoff_datetime", T.TimestampNTZType()),
        ("passenger_count", T.DoubleType()),
        ("trip_distance", T.DoubleType()),
        ("fare_amount", T.DoubleType()),
        ("total_amount", T.DoubleType()),
    )
    # Taxi type from the lower-cased file name: the first label contained wins.
    type_labels: tuple[str, ...] = ("yellow", "green")
    unknown_type: str = "unknown"
    # The first four digits, a hyphen and two digits in a file name give its year and month.
    period_pattern: str = r"([0-9]{4})-([0-9]{2})"
    # Plausible trip distance in miles, both ends excluded.
    min_distance: float = 0.0
    max_distance: float = 100.0

    def alias_map(self) -> dict[str, tuple[str, ...]]:
        return dict(self.aliases)

    def type_of(self, column: str) -> T.DataType:
        return dict(self.types)[column]

    def default_of(self, column: str) -> float | None:
        return dict(self.defaults).get(column)


TAXI = TripContract()

# Canonical columns that every normalised trip frame carries, in this order.
CANONICAL = tuple(name for name, _ in TAXI.aliases)

SUMMARY_KEYS = ("year", "month", "taxi_type")
SUMMARY_METRICS = (
    "total_trips",
    "avg_distance",
    "avg_fare",
    "total_revenue",
    "max_distance",
    "min_distance",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("max_distance", T.DoubleType()),
        T.StructField("min_distance", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class StoreLayout:
    """Folder prefixes of the object store, relative to its root."""

    archive: str = "archive/taxis/"
    raw: str = "raw/taxis/"
    queue: str = "queue/"
    processed: str = "processed/taxis/"
    output: str = "output/taxis/"
    # Partition order of the two tables.
    trip_partitions: tuple[str, ...] = field(default=("taxi_type", "year", "month"))
    summary_partitions: tuple[str, ...] = field(default=("year", "month", "taxi_type"))


LAYOUT = StoreLayout()
