"""Read-only jobs over the trip tables: per-file profiles, the cleaning rules one
by one, the monthly summary and its views, and analytical reports.

Every function takes the session and the folder holding the tables and returns
a lazy DataFrame. Aggregations run as partial (map-side) plus final hash
aggregates, so a hot period or a hot file costs one partial row per task in the
shuffle, never a whole group on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.contract import SUMMARY_KEYS, TAXI
from tripmill.functions import naming, trips as trip_fns
from tripmill.operators import clean as cleaning
from tripmill.operators.normalize import FILE_COLUMN, missing_required, resolve_columns
from tripmill.operators.occupancy import underway_peak
from tripmill.operators.summarize import conform_summary, summarize, top_per_group
from tripmill.plans.inputs import CANONICAL_TRIP_COLUMNS, cleaned_trips, trips
from tripmill.sources.tables import trip_tables

#: Rows that a task compares at once. Up to 200 partitions are written without holding rows in memory.
ROWS_IN_PARTITION = 250_000
MOST_PARTITIONS = 200


# ---------------------------------------------------------------- per-file facts


def trip_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw file: rows, stored column count and the raw pickup time range."""
    parts = []
    for frame in trip_tables(spark, base_dir):
        stored = [c for c in frame.columns if c != FILE_COLUMN]
        pickup = resolve_columns(stored, TAXI)["pickup_datetime"]
        pickup_col = F.col(f"`{pickup}`") if pickup else F.lit(None).cast("timestamp_ntz")
        parts.append(
            frame.groupBy(F.col(FILE_COLUMN).alias("file_name")).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(stored)).cast("int").alias("column_count"),
                F.min(pickup_col).cast("timestamp_ntz").alias("min_pickup"),
                F.max(pickup_col).cast("timestamp_ntz").alias("max_pickup"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_files(spark: SparkSession, base_dir: str) -> DataFrame:
    names = None
    for frame in trip_tables(spark, base_dir):
        f = frame.select(F.col(FILE_COLUMN).alias("file_name"))
        names = f if names is None else names.unionByName(f)
    return names.distinct()


def taxi_type_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxi type of every file, from its base name alone."""
    return _distinct_files(spark, base_dir).select(
        "file_name", naming.taxi_type_of("file_name").alias("taxi_type")
    )


def file_period_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and month of every file from its name, and whether it carries a period."""
    year, month = naming.period_of("file_name")
    return _distinct_files(spark, base_dir).select(
        "file_name",
        year.alias("year"),
        month.alias("month"),
        naming.has_period("file_name").alias("has_period"),
    )


_SOURCE_COLUMNS = (
    ("pickup_datetime", "pickup_source"),
    ("dropoff_datetime", "dropoff_source"),
    ("passenger_count", "passenger_source"),
    ("trip_distance", "distance_source"),
    ("fare_amount", "fare_source"),
    ("total_amount", "total_source"),
)


def trip_column_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, the stored column that supplies each canonical trip column."""
    parts = []
    for frame in trip_tables(spark, base_dir):
        stored = [c for c in frame.columns if c != FILE_COLUMN]
        resolved = resolve_columns(stored, TAXI)
        parts.append(
            frame.select(F.col(FILE_COLUMN).alias("file_name"))
            .distinct()
            .select(
                "file_name",
                *[
                    F.lit(resolved[canonical]).cast("string").alias(out)
                    for canonical, out in _SOURCE_COLUMNS
                ],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, the required trip columns it lacks and whether it is complete."""
    parts = []
    for frame in trip_tables(spark, base_dir):
        stored = [c for c in frame.columns if c != FILE_COLUMN]
        missing = missing_required(stored, TAXI)
        missing_col = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
        parts.append(
            frame.select(F.col(FILE_COLUMN).alias("file_name"))
            .distinct()
            .select("file_name", missing_col.alias("missing"), F.lit(not missing).alias("ok"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- row-level columns


MIXED_UNION_COLUMNS = (
    "source_file", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "ehail_fee", "trip_type",
)


def mixed_schema_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow and green files in one table with canonical names and types, every row kept."""
    return trips(spark, base_dir).select(*MIXED_UNION_COLUMNS)


def passenger_default_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored passenger count, or 1.0 for every row of a file without the column."""
    return trips(spark, base_dir).select("source_file", "passenger_count")


def pickup_period_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year and month of every pickup, independent of the session zone."""
    pickup = F.col("pickup_datetime")
    return trips(spark, base_dir).select(
        "source_file", pickup, F.year(pickup).alias("year"), F.month(pickup).alias("month")
    )


def trip_duration_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes between pickup and dropoff, each first cut to whole seconds."""
    return trips(spark, base_dir).select(
        "source_file",
        "pickup_datetime",
        "dropoff_datetime",
        trip_fns.duration_minutes("pickup_datetime", "dropoff_datetime").alias("trip_duration"),
    )


def pickup_hour_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day 0-23 of every pickup as written."""
    return trips(spark, base_dir).select(
        "source_file", "pickup_datetime", trip_fns.pickup_hour("pickup_datetime").alias("pickup_hour")
    )


def passenger_count_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger counts with null and NaN replaced by 1; zero and others kept."""
    return trips(spark, base_dir).select(
        "source_file", trip_fns.fill_missing("passenger_count", 1.0).alias("passenger_count")
    )


# ---------------------------------------------------------------- rule filters


def _rule_filter(spark: SparkSession, base_dir: str, rules: tuple[str, ...]) -> DataFrame:
    tagged = cleaning.with_file_facts(trips(spark, base_dir))
    return cleaning.keep_rules(tagged, rules).select(*CANONICAL_TRIP_COLUMNS)


def in_period_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose pickup lies in the year and month named by their file."""
    return _rule_filter(spark, base_dir, ("no_period", "period"))


def duration_rule_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with a positive whole-second duration."""
    return _rule_filter(spark, base_dir, ("duration",))


def distance_rule_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips strictly between 0 and 100 miles."""
    return _rule_filter(spark, base_dir, ("distance",))


def fare_rule_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with a positive fare."""
    return _rule_filter(spark, base_dir, ("fare",))


def total_rule_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with a positive total amount."""
    return _rule_filter(spark, base_dir, ("total",))


# ---------------------------------------------------------------- summaries


def monthly_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six metrics per month and taxi type over all cleaned trips; nothing written."""
    return conform_summary(summarize(cleaned_trips(spark, base_dir)))


def trip_count_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned trips per month and taxi type."""
    return cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_trips")
    )


def mean_distance_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance of cleaned trips per month and taxi type."""
    return cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS).agg(
        F.avg("trip_distance").alias("avg_distance")
    )


def mean_fare_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare of cleaned trips per month and taxi type (NaN if a fare is NaN)."""
    return cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS).agg(
        F.avg("fare_amount").alias("avg_fare")
    )


def revenue_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of total amounts of cleaned trips per month and taxi type."""
    return cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS).agg(
        F.sum("total_amount").alias("total_revenue")
    )


def distance_range_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest and shortest cleaned trip per month and taxi type."""
    return cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS).agg(
        F.max("trip_distance").alias("max_distance"), F.min("trip_distance").alias("min_distance")
    )


def hourly_pickup_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and mean duration by pickup hour, per month and taxi type."""
    return cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS, "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("avg_duration")
    )


def yearly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly trips, revenue and mean distance per taxi type, from the trips themselves."""
    return cleaned_trips(spark, base_dir).groupBy("year", "taxi_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def month_over_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's trips and revenue next to the calendar month before, same type.

    The month before is the row before, if the two adjoin. The window runs over the monthly
    totals - one row per month and type - so its size is set by the calendar, not by the trips.
    """
    monthly = (
        cleaned_trips(spark, base_dir)
        .groupBy(*SUMMARY_KEYS)
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"))
    )
    number = F.col("year") * 12 + F.col("month")
    before = Window.partitionBy("taxi_type").orderBy("year", "month")
    adjoins = number - F.lag(number).over(before) == 1
    return monthly.select(
        *SUMMARY_KEYS,
        "total_trips",
        "total_revenue",
        F.when(adjoins, F.lag("total_trips").over(before)).alias("prev_total_trips"),
        F.when(adjoins, F.lag("total_revenue").over(before)).alias("prev_total_revenue"),
    ).withColumn("trips_change", F.col("total_trips").cast("double") / F.col("prev_total_trips") - 1)


# Relative rank error of the approximate percentiles: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distance_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of distance and fare per month and type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built on
    the map side; the rank error is at most n / QUANTILE_ACCURACY.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9))
    agg = cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS).agg(
        F.percentile_approx("trip_distance", qs, QUANTILE_ACCURACY).alias("d"),
        F.percentile_approx("fare_amount", qs, QUANTILE_ACCURACY).alias("f"),
    )
    return agg.select(
        *SUMMARY_KEYS,
        F.col("d")[0].alias("distance_p50"),
        F.col("d")[1].alias("distance_p90"),
        F.col("f")[0].alias("fare_p50"),
        F.col("f")[1].alias("fare_p90"),
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def zone_pair_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per month and taxi type (HyperLogLog++)."""
    pair = F.struct(F.col("PULocationID"), F.col("DOLocationID"))
    return cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS).agg(
        F.approx_count_distinct(pair, DISTINCT_RSD).alias("zone_pairs")
    )


def pickup_zone_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones per month and type; ties go to the smaller zone."""
    counts = cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS, "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    ranked = top_per_group(
        counts, SUMMARY_KEYS, [F.col("trips").desc(), F.col("PULocationID").asc()], k
    )
    return ranked.select(*SUMMARY_KEYS, F.col("rank").cast("int"), "PULocationID", "trips")


def zone_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips from every pickup to every dropoff zone per month and type, the busiest pairs first.

    The ranking sorts one row per pair of zones, whatever the number of trips.
    """
    zones = ("PULocationID", "DOLocationID")
    flows = cleaned_trips(spark, base_dir).groupBy(*SUMMARY_KEYS, *zones).agg(F.count(F.lit(1)).alias("trips"))
    busiest = Window.partitionBy(*SUMMARY_KEYS).orderBy(F.col("trips").desc(), *zones)
    return flows.withColumn("rank", F.row_number().over(busiest))


# ---------------------------------------------------------------- data quality


def _with_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = cleaning.with_file_facts(trips(spark, base_dir))
    return tagged.withColumn("reason", cleaning.first_failed_rule())


def data_quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: rows read, kept, dropped by each rule, fills and the load status."""
    return file_quality(_with_reason(spark, base_dir))


def file_quality(with_reason: DataFrame) -> DataFrame:
    """Per-file counts from rows tagged with ``reason`` and ``file_year``."""

    def n(cond):
        return F.count_if(cond).cast("long")

    reason = F.col("reason")
    agg = with_reason.groupBy(F.col(FILE_COLUMN).alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.max(F.col("file_year").isNotNull()).alias("has_period"),
        n(reason.isNull()).alias("rows_kept"),
        *[n(reason == r).alias(f"failed_{r}") for r in cleaning.RULES[1:]],
        n(reason.isNull() & trip_fns.is_missing("passenger_count")).alias("passengers_filled"),
    )
    status = (
        F.when(~F.col("has_period"), F.lit("failed"))
        .when(F.col("rows_kept") == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return agg.select(
        "file_name",
        status.alias("status"),
        "rows_read",
        "rows_kept",
        *[f"failed_{r}" for r in cleaning.RULES[1:]],
        "passengers_filled",
    )


def late_trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows filed under the wrong month, counted by the month their pickup falls in."""
    tagged = cleaning.with_file_facts(trips(spark, base_dir))
    pickup = F.col("pickup_datetime")
    late = tagged.where(
        F.col("file_year").isNotNull()
        & pickup.isNotNull()
        & ((F.year(pickup) != F.col("file_year")) | (F.month(pickup) != F.col("file_month")))
    )
    return late.groupBy(
        FILE_COLUMN,
        F.year(pickup).alias("pickup_year"),
        F.month(pickup).alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: rows, distinct rows over every stored column, and exact repeats.

    Identical rows are brought together first, in as many partitions as the table
    needs for a task to hold few of them; then the distinct rows are counted per
    file. Tasks that read a file only pass its rows on, however large it is.
    """
    parts = []
    for frame in trip_tables(spark, base_dir):
        # Floating-point keys are left out: the grouping compares them in another form (-0.0 as 0.0).
        keys = [F.col(f"`{c}`") for c, kind in frame.dtypes if kind not in ("float", "double")]
        partitions = min(MOST_PARTITIONS, 1 + frame.count() // ROWS_IN_PARTITION)
        copies = frame.repartition(partitions, *keys).groupBy(*[F.col(f"`{c}`") for c in frame.columns]).agg(
            F.count(F.lit(1)).alias("copies")
        )
        parts.append(
            copies.groupBy(F.col(FILE_COLUMN).alias("file_name")).agg(
                F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "file_name", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )


def quarantined_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the cleaning drops, tagged with the first rule each fails (not written)."""
    return _with_reason(spark, base_dir).where(F.col("reason").isNotNull()).select(
        FILE_COLUMN,
        "reason",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )


def trips_underway_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most trips under way at one moment in each month and taxi type, and when: the fleet that the month needed."""
    return underway_peak(cleaned_trips(spark, base_dir))
