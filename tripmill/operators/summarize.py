"""The monthly six-metric summary and the ways callers read it.

``summarize`` is one hash aggregate: Spark computes partial aggregates on the
map side, so a period that holds a third of all trips still ships only one
partial row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.contract import SUMMARY_KEYS, SUMMARY_METRICS, SUMMARY_SCHEMA


def summary_aggregates() -> list[Column]:
    """The six metrics over cleaned trips."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
        F.max("trip_distance").alias("max_distance"),
        F.min("trip_distance").alias("min_distance"),
    ]


def summarize(cleaned: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Trips, mean distance, mean fare, revenue and distance range per key."""
    return cleaned.groupBy(*keys).agg(*summary_aggregates())


def trip_sums(kept: Column) -> list[Column]:
    """What those trips of a group that are ``kept`` add to a summary; :func:`summarize_sums` combines groups."""

    def of(column: str) -> Column:
        return F.when(kept, F.col(column))

    return [
        F.count_if(kept).alias("total_trips"),
        F.sum(of("trip_distance")).alias("distance_sum"),
        F.sum(of("fare_amount")).alias("fare_sum"),
        F.sum(of("total_amount")).alias("total_revenue"),
        F.max(of("trip_distance")).alias("max_distance"),
        F.min(of("trip_distance")).alias("min_distance"),
    ]


def summarize_sums(sums: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """The summary of all trips behind ``sums``. A key without trips gets no row."""
    total = F.sum("total_trips")
    return (
        sums.where(F.col("total_trips") > 0)
        .groupBy(*keys)
        .agg(
            total.alias("total_trips"),
            (F.sum("distance_sum") / total).alias("avg_distance"),
            (F.sum("fare_sum") / total).alias("avg_fare"),
            F.sum("total_revenue").alias("total_revenue"),
            F.max("max_distance").alias("max_distance"),
            F.min("min_distance").alias("min_distance"),
        )
    )


def conform_summary(df: DataFrame) -> DataFrame:
    """Select and cast the nine summary columns in their canonical order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA])


def metric_preference() -> list[Column]:
    """Order that makes the 'best' stored row first: most trips, then the larger
    mean distance, mean fare, revenue, max and min distance; nulls last."""
    return [F.col(m).desc_nulls_last() for m in SUMMARY_METRICS]


def one_per_key(summary: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """One stored summary row per key, chosen deterministically.

    ``max`` over a struct of the metrics compares field by field with nulls
    smallest, which is exactly the preference order. It is a plain aggregate
    with map-side partial aggregation, so a key holding many rows never lands
    whole on one task.
    """
    best = F.max(F.struct(*[F.col(m) for m in SUMMARY_METRICS])).alias("best")
    return summary.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"best.{m}").alias(m) for m in SUMMARY_METRICS]
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit below
    the shuffle, so each task sends at most ``k`` rows per group onward.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(rank_column, F.row_number().over(w))
        .where(F.col(rank_column) <= k)
    )


def preview(summary: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, limit: int = 10) -> DataFrame:
    """Up to ``limit`` stored rows per key, best first, numbered by ``preview_rank``."""
    ranked = top_per_group(summary, keys, metric_preference(), limit, "preview_rank")
    return ranked.select(*keys, "preview_rank", *SUMMARY_METRICS)


def metric_record(summary: DataFrame) -> DataFrame:
    """Each summary row as one nine-field ``record`` struct; absent values are nulls."""
    return summary.select(
        F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA]).alias(
            "record"
        )
    )


CHART_METRICS = ("total_trips", "avg_distance", "avg_fare", "total_revenue")


def metrics_long(chosen: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Four (metric, value) rows per key for charting; a missing value becomes 0."""
    wide = chosen.select(*keys, *[F.col(m).cast("double").alias(m) for m in CHART_METRICS])
    long = wide.unpivot(list(keys), list(CHART_METRICS), "metric", "value")
    return long.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))


def compare_summaries(before: DataFrame, after: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Both states of each period side by side, with the change in trips and, in cents, in revenue; an absent period counts as 0."""
    old = before.select(*keys, *[F.col(m).alias(f"{m}_before") for m in SUMMARY_METRICS])
    new = after.select(*keys, *[F.col(m).alias(f"{m}_after") for m in SUMMARY_METRICS])

    def change(metric: str) -> Column:
        return F.coalesce(F.col(f"{metric}_after"), F.lit(0)) - F.coalesce(F.col(f"{metric}_before"), F.lit(0))

    return old.join(new, list(keys), "full").select(
        *keys,
        *[f"{m}_{state}" for m in SUMMARY_METRICS for state in ("before", "after")],
        change("total_trips").alias("total_trips_change"),
        F.round(change("total_revenue"), 2).alias("total_revenue_change"),
    )
