"""How many trips are under way at once.

A sweep over start and end events: one more trip at each pickup, one fewer at each
dropoff. The running sum would need all events of a group in one task, so time is cut into
hours. Sums over whole hours, a small table, say how many trips are under way when an hour
begins; the events of each hour are then summed on their own, many hours at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.contract import SUMMARY_KEYS
from tripmill.functions.trips import epoch_seconds

SPAN_SECONDS = 3600


def underway_peak(cleaned: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """``peak_trips``, the most trips of each group under way at one moment, and ``peak_at``, the first such moment.

    A trip is under way from its pickup up to, but not including, its dropoff. Events of the same moment are
    added up first, so a trip that ends when another starts doesn't overlap it.
    """
    ends = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
    moments = cleaned.select(*keys, ends.alias("event")).groupBy(*keys, "event.at").agg(F.sum("event.change").alias("change"))
    moments = moments.withColumn("span", F.floor(epoch_seconds("at") / SPAN_SECONDS))

    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = moments.groupBy(*keys, "span").agg(F.sum("change").alias("change"))
    spans = spans.select(*keys, "span", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("at_start"))

    so_far = Window.partitionBy(*keys, "span").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.select(*keys, "span", "at", F.sum("change").over(so_far).alias("since_start")).join(spans, [*keys, "span"])
    underway = running.select(*keys, "at", (F.col("at_start") + F.col("since_start")).alias("underway"))
    first = F.min_by("at", F.struct((-F.col("underway")).alias("fewest"), "at"))
    return underway.groupBy(*keys).agg(F.max("underway").alias("peak_trips"), first.alias("peak_at"))
