"""Column expressions over trip rows: epoch seconds, duration, hour, fills."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp, rounded down.

    Counted from the calendar day and the clock time as written: a difference of
    timestamps would pass through the session's zone and its clock changes.
    """
    ts = _col(ts)
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def whole_second_gap(start: Column | str, end: Column | str) -> Column:
    """Seconds between the two times after cutting each down to a whole second."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("long")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Trip duration in minutes from whole-second ends; null if either end is null."""
    return whole_second_gap(start, end).cast("double") / F.lit(60.0)


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of a zone-less timestamp, as written."""
    return F.hour(_col(ts)).cast("int")


def fill_missing(c: Column | str, value: float) -> Column:
    """Replace null and NaN by ``value``; zero and negatives are kept."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)


def is_missing(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)
