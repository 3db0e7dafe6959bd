"""Cleaning rules for normalised trips.

A trip row survives when, in this order:

1. ``no_period`` - its file name carries a period (four digits, hyphen, two digits);
2. ``period``    - its pickup falls in that calendar year and month;
3. ``duration``  - dropoff minus pickup, each cut to whole seconds, is positive;
4. ``distance``  - ``min_distance < trip_distance < max_distance`` (NaN fails);
5. ``fare``      - ``fare_amount > 0`` (NaN passes, as NaN sorts above every number);
6. ``total``     - ``total_amount > 0`` (same).

A null fails every rule. Survivors get ``taxi_type``, ``year``, ``month`` (of the
pickup, equal to the file's period), ``trip_duration`` in minutes and
``pickup_hour``, and a missing passenger count becomes 1.

Every rule is a built-in column predicate, so Catalyst pushes the distance,
fare and total bounds into the Parquet scan and the whole chain stays in one
code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.contract import TAXI, TripContract
from tripmill.functions import naming, trips
from tripmill.operators.normalize import FILE_COLUMN

RULES = ("no_period", "period", "duration", "distance", "fare", "total")


def file_fact_columns(file_column: str = FILE_COLUMN, contract: TripContract = TAXI) -> dict[str, Column]:
    """``taxi_type``, ``file_year`` and ``file_month`` of a file name column."""
    year, month = naming.period_of(F.col(file_column), contract)
    return {
        "taxi_type": naming.taxi_type_of(F.col(file_column), contract),
        "file_year": year,
        "file_month": month,
    }


def with_file_facts(
    df: DataFrame, contract: TripContract = TAXI, file_column: str = FILE_COLUMN
) -> DataFrame:
    """Add ``taxi_type``, ``file_year`` and ``file_month`` taken from each row's file name.

    Plain column expressions: nothing is shuffled, and facts that a query does not
    use are never computed.
    """
    return df.withColumns(file_fact_columns(file_column, contract))


def rule_checks(contract: TripContract = TAXI) -> dict[str, Column]:
    """Rule name -> predicate that is true when the row passes it (null counts as a fail).

    Expects ``file_year`` and ``file_month`` from :func:`with_file_facts`.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    dist = F.col("trip_distance")
    return {
        "no_period": F.col("file_year").isNotNull() & F.col("file_month").isNotNull(),
        "period": (F.year(pickup) == F.col("file_year"))
        & (F.month(pickup) == F.col("file_month")),
        "duration": trips.whole_second_gap(pickup, dropoff) > 0,
        "distance": (dist > F.lit(contract.min_distance)) & (dist < F.lit(contract.max_distance)),
        "fare": F.col("fare_amount") > 0,
        "total": F.col("total_amount") > 0,
    }


def passes(check: Column) -> Column:
    return F.coalesce(check, F.lit(False))


def keep_rules(df: DataFrame, rules: tuple[str, ...], contract: TripContract = TAXI) -> DataFrame:
    """Keep rows passing every named rule.

    A filter drops rows whose predicate is null, so the plain predicates are
    used: simple comparisons such as ``trip_distance > 0`` then reach the
    Parquet reader as pushed filters and skip row groups by their statistics.
    """
    checks = rule_checks(contract)
    cond = None
    for r in rules:
        cond = checks[r] if cond is None else cond & checks[r]
    return df.where(cond)


def first_failed_rule(contract: TripContract = TAXI) -> Column:
    """Name of the first rule a row fails, or null for a survivor."""
    checks = rule_checks(contract)
    out = None
    for r in RULES:
        failed = ~passes(checks[r])
        out = F.when(failed, F.lit(r)) if out is None else out.when(failed, F.lit(r))
    return out


def with_derived(df: DataFrame, contract: TripContract = TAXI) -> DataFrame:
    """Add year, month, trip_duration and pickup_hour of the pickup, and fill defaults."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    cols = {
        "year": F.year(pickup).cast("int"),
        "month": F.month(pickup).cast("int"),
        "trip_duration": trips.duration_minutes(pickup, dropoff),
        "pickup_hour": trips.pickup_hour(pickup),
    }
    for name, value in contract.defaults:
        cols[name] = trips.fill_missing(name, value)
    return df.withColumns(cols)


def clean(
    df: DataFrame,
    contract: TripContract = TAXI,
    file_column: str = FILE_COLUMN,
) -> DataFrame:
    """Survivors of every rule with the derived columns; file facts are dropped."""
    tagged = with_file_facts(df, contract, file_column)
    kept = keep_rules(tagged, RULES, contract)
    return with_derived(kept, contract).drop("file_year", "file_month")


def rejected(
    df: DataFrame, contract: TripContract = TAXI, file_column: str = FILE_COLUMN
) -> DataFrame:
    """Rows that fail a rule, tagged with ``reason``: the first rule failed."""
    tagged = with_file_facts(df, contract, file_column)
    return (
        tagged.withColumn("reason", first_failed_rule(contract))
        .where(F.col("reason").isNotNull())
        .drop("file_year", "file_month")
    )
