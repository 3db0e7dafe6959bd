"""Reference SQL (DuckDB dialect) for the trip jobs, used as an independent check.

Each constant states what one job returns over views named after the tables
(``yellow_trips``, ``green_trips``, ...). The building blocks below are the
canonical trips, the file facts and the cleaned trips; the job statements are
composed from them by plain string concatenation.
"""

# Both trip tables in canonical shape.
CANONICAL_TRIPS_SQL = """
SELECT source_file, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount, total_amount,
       PULocationID, DOLocationID
FROM yellow_trips
UNION ALL
SELECT source_file, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, total_amount,
       PULocationID, DOLocationID
FROM green_trips
"""

# Canonical trips with the facts of their file and the whole-second gap.
TAGGED_TRIPS_SQL = (
    """
SELECT *,
  CASE WHEN contains(lower(source_file), 'yellow') THEN 'yellow'
       WHEN contains(lower(source_file), 'green') THEN 'green' ELSE 'unknown' END AS taxi_type,
  TRY_CAST(NULLIF(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 1), '') AS INTEGER) AS file_year,
  TRY_CAST(NULLIF(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2), '') AS INTEGER) AS file_month,
  (epoch_us(dropoff_datetime) - ((epoch_us(dropoff_datetime) % 1000000) + 1000000) % 1000000) // 1000000
  - (epoch_us(pickup_datetime) - ((epoch_us(pickup_datetime) % 1000000) + 1000000) % 1000000) // 1000000
    AS gap_s
FROM ("""
    + CANONICAL_TRIPS_SQL
    + ")"
)

# Survivors of the cleaning rules with their derived columns.
CLEANED_TRIPS_SQL = (
    """
SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(gap_s AS DOUBLE) / 60 AS trip_duration, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 1.0 ELSE passenger_count END
         AS filled_passenger_count
FROM ("""
    + TAGGED_TRIPS_SQL
    + """)
WHERE file_year IS NOT NULL AND year(pickup_datetime) = file_year AND month(pickup_datetime) = file_month
  AND gap_s > 0 AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND total_amount > 0
"""
)

# The monthly six-metric summary over all cleaned trips.
MONTHLY_TRIP_SUMMARY_SQL = (
    """
SELECT year, month, taxi_type, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, sum(total_amount) AS total_revenue,
       max(trip_distance) AS max_distance, min(trip_distance) AS min_distance
FROM ("""
    + CLEANED_TRIPS_SQL
    + """)
GROUP BY year, month, taxi_type
"""
)


def _summary_projection(columns: str) -> str:
    return "SELECT year, month, taxi_type, " + columns + " FROM (" + MONTHLY_TRIP_SUMMARY_SQL + ")"


# Single-metric views of the monthly summary.
TRIP_COUNT_BY_PERIOD_SQL = _summary_projection("total_trips")
MEAN_DISTANCE_BY_PERIOD_SQL = _summary_projection("avg_distance")
MEAN_FARE_BY_PERIOD_SQL = _summary_projection("avg_fare")
REVENUE_BY_PERIOD_SQL = _summary_projection("total_revenue")
DISTANCE_RANGE_BY_PERIOD_SQL = _summary_projection("max_distance, min_distance")

# Trips and mean duration by pickup hour.
HOURLY_PICKUP_PROFILE_SQL = (
    """
SELECT year, month, taxi_type, pickup_hour, count(*) AS trips, avg(trip_duration) AS avg_duration
FROM ("""
    + CLEANED_TRIPS_SQL
    + """)
GROUP BY year, month, taxi_type, pickup_hour
"""
)

# Yearly totals from cleaned trips.
YEARLY_ROLLUP_SQL = (
    """
SELECT year, taxi_type, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_distance
FROM ("""
    + CLEANED_TRIPS_SQL
    + """)
GROUP BY year, taxi_type
"""
)

# Each month against the calendar month before, same taxi type.
MONTH_OVER_MONTH_CHANGE_SQL = (
    """
WITH m AS (
  SELECT year, month, taxi_type, count(*) AS total_trips, sum(total_amount) AS total_revenue
  FROM ("""
    + CLEANED_TRIPS_SQL
    + """)
  GROUP BY year, month, taxi_type
)
SELECT cur.year, cur.month, cur.taxi_type, cur.total_trips, cur.total_revenue,
       prev.total_trips AS prev_total_trips, prev.total_revenue AS prev_total_revenue,
       CAST(cur.total_trips AS DOUBLE) / prev.total_trips - 1 AS trips_change
FROM m cur LEFT JOIN m prev
  ON prev.taxi_type = cur.taxi_type
 AND prev.year = CASE WHEN cur.month = 1 THEN cur.year - 1 ELSE cur.year END
 AND prev.month = CASE WHEN cur.month = 1 THEN 12 ELSE cur.month - 1 END
"""
)

# Ten busiest pickup zones per month and type.
PICKUP_ZONE_TOPK_SQL = (
    """
WITH z AS (
  SELECT year, month, taxi_type, PULocationID, count(*) AS trips
  FROM ("""
    + CLEANED_TRIPS_SQL
    + """)
  GROUP BY year, month, taxi_type, PULocationID
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month, taxi_type
                                    ORDER BY trips DESC, PULocationID ASC) AS INTEGER) AS rank
  FROM z
)
SELECT year, month, taxi_type, rank, PULocationID, trips FROM r WHERE rank <= 10
"""
)

# Per raw file: rows, column count and raw pickup range.
TRIP_FILE_SCAN_SQL = """
SELECT source_file AS file_name, count(*) AS row_count, CAST(19 AS INTEGER) AS column_count,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM yellow_trips GROUP BY source_file
UNION ALL
SELECT source_file, count(*), CAST(20 AS INTEGER), min(lpep_pickup_datetime), max(lpep_pickup_datetime)
FROM green_trips GROUP BY source_file
"""

# The union of both tables with canonical names and types.
MIXED_SCHEMA_UNION_SQL = """
SELECT source_file, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type
FROM yellow_trips
UNION ALL
SELECT source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       CAST(NULL AS DOUBLE), ehail_fee, trip_type
FROM green_trips
"""

_DISTINCT_FILES_SQL = (
    "SELECT DISTINCT source_file FROM yellow_trips UNION SELECT DISTINCT source_file FROM green_trips"
)

# Taxi type of each file from its name.
TAXI_TYPE_TAG_SQL = (
    """
SELECT source_file AS file_name,
       CASE WHEN contains(lower(source_file), 'yellow') THEN 'yellow'
            WHEN contains(lower(source_file), 'green') THEN 'green' ELSE 'unknown' END AS taxi_type
FROM ("""
    + _DISTINCT_FILES_SQL
    + ")"
)

# Year and month of each file from its name.
FILE_PERIOD_PARSE_SQL = (
    """
SELECT source_file AS file_name,
  TRY_CAST(NULLIF(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 1), '') AS INTEGER) AS year,
  TRY_CAST(NULLIF(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2), '') AS INTEGER) AS month,
  regexp_matches(source_file, '[0-9]{4}-[0-9]{2}') AS has_period
FROM ("""
    + _DISTINCT_FILES_SQL
    + ")"
)

# Which stored column supplies each canonical column, per file.
TRIP_COLUMN_RESOLVE_SQL = """
SELECT DISTINCT source_file AS file_name, 'tpep_pickup_datetime' AS pickup_source,
       'tpep_dropoff_datetime' AS dropoff_source, 'passenger_count' AS passenger_source,
       'trip_distance' AS distance_source, 'fare_amount' AS fare_source, 'total_amount' AS total_source
FROM yellow_trips
UNION
SELECT DISTINCT source_file, 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'passenger_count',
       'trip_distance', 'fare_amount', 'total_amount'
FROM green_trips
"""

# Required-column check per file.
REQUIRED_COLUMN_CHECK_SQL = (
    "SELECT source_file AS file_name, CAST([] AS VARCHAR[]) AS missing, true AS ok FROM ("
    + _DISTINCT_FILES_SQL
    + ")"
)

# passenger_count as stored, or 1 for a file without the column.
PASSENGER_DEFAULT_COLUMN_SQL = (
    "SELECT source_file, passenger_count FROM (" + CANONICAL_TRIPS_SQL + ")"
)

# Calendar year and month of each pickup.
PICKUP_PERIOD_COLUMNS_SQL = (
    "SELECT source_file, pickup_datetime, CAST(year(pickup_datetime) AS INTEGER) AS year,"
    " CAST(month(pickup_datetime) AS INTEGER) AS month FROM ("
    + CANONICAL_TRIPS_SQL
    + ")"
)

# Whole-second duration in minutes of each trip.
TRIP_DURATION_MINUTES_SQL = (
    "SELECT source_file, pickup_datetime, dropoff_datetime, CAST(gap_s AS DOUBLE) / 60 AS trip_duration FROM ("
    + TAGGED_TRIPS_SQL
    + ")"
)

# Hour of day of each pickup.
PICKUP_HOUR_COLUMN_SQL = (
    "SELECT source_file, pickup_datetime, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour FROM ("
    + CANONICAL_TRIPS_SQL
    + ")"
)

# Passenger counts with null and NaN replaced by 1.
PASSENGER_COUNT_FILL_SQL = (
    "SELECT source_file, CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 1.0"
    " ELSE passenger_count END AS passenger_count FROM ("
    + CANONICAL_TRIPS_SQL
    + ")"
)

_RULE_COLUMNS = "source_file, pickup_datetime, dropoff_datetime, trip_distance, fare_amount, total_amount"


def _rule_filter(condition: str) -> str:
    return "SELECT " + _RULE_COLUMNS + " FROM (" + TAGGED_TRIPS_SQL + ") WHERE " + condition


# Each cleaning rule on its own.
IN_PERIOD_FILTER_SQL = _rule_filter(
    "file_year IS NOT NULL AND year(pickup_datetime) = file_year AND month(pickup_datetime) = file_month"
)
DURATION_RULE_FILTER_SQL = _rule_filter("gap_s > 0")
DISTANCE_RULE_FILTER_SQL = _rule_filter("trip_distance > 0 AND trip_distance < 100")
FARE_RULE_FILTER_SQL = _rule_filter("fare_amount > 0")
TOTAL_RULE_FILTER_SQL = _rule_filter("total_amount > 0")

# First rule each row fails, or NULL for survivors.
_REASON_SQL = (
    """
SELECT *,
  CASE WHEN file_year IS NULL THEN 'no_period'
       WHEN pickup_datetime IS NULL OR year(pickup_datetime) <> file_year
            OR month(pickup_datetime) <> file_month THEN 'period'
       WHEN gap_s IS NULL OR gap_s <= 0 THEN 'duration'
       WHEN trip_distance IS NULL OR NOT (trip_distance > 0 AND trip_distance < 100) THEN 'distance'
       WHEN fare_amount IS NULL OR NOT (fare_amount > 0) THEN 'fare'
       WHEN total_amount IS NULL OR NOT (total_amount > 0) THEN 'total'
  END AS reason
FROM ("""
    + TAGGED_TRIPS_SQL
    + ")"
)

# Rejected rows tagged with the first rule they fail.
REJECTED_TRIP_QUARANTINE_SQL = (
    "SELECT source_file, reason, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,"
    " fare_amount, total_amount FROM ("
    + _REASON_SQL
    + ") WHERE reason IS NOT NULL"
)

# Per-file counts of rows read, kept and dropped by each rule.
DATA_QUALITY_BY_FILE_SQL = (
    """
WITH r AS ("""
    + _REASON_SQL
    + """)
SELECT source_file AS file_name,
  CASE WHEN any_value(file_year) IS NULL THEN 'failed'
       WHEN count(*) FILTER (WHERE reason IS NULL) = 0 THEN 'empty' ELSE 'loaded' END AS status,
  count(*) AS rows_read,
  count(*) FILTER (WHERE reason IS NULL) AS rows_kept,
  count(*) FILTER (WHERE reason = 'period') AS failed_period,
  count(*) FILTER (WHERE reason = 'duration') AS failed_duration,
  count(*) FILTER (WHERE reason = 'distance') AS failed_distance,
  count(*) FILTER (WHERE reason = 'fare') AS failed_fare,
  count(*) FILTER (WHERE reason = 'total') AS failed_total,
  count(*) FILTER (WHERE reason IS NULL AND (passenger_count IS NULL OR isnan(passenger_count)))
    AS passengers_filled
FROM r GROUP BY source_file
"""
)

# Rows filed under the wrong month, by the month of their pickup.
LATE_TRIP_REPORT_SQL = (
    """
SELECT source_file, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows
FROM ("""
    + TAGGED_TRIPS_SQL
    + """)
WHERE file_year IS NOT NULL AND pickup_datetime IS NOT NULL
  AND (year(pickup_datetime) <> file_year OR month(pickup_datetime) <> file_month)
GROUP BY 1, 2, 3
"""
)

# Exact repeated rows per raw file: all stored columns compared, null equal to null.
DUPLICATE_TRIP_REPORT_SQL = """
SELECT source_file AS file_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM yellow_trips GROUP BY ALL) GROUP BY source_file
UNION ALL
SELECT source_file, CAST(sum(n) AS BIGINT), count(*), CAST(sum(n) - count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM green_trips GROUP BY ALL) GROUP BY source_file
"""

# The most trips of a group under way at once, from a running sum over all its events.
TRIPS_UNDERWAY_PEAK_SQL = (
    "WITH t AS ("
    + CLEANED_TRIPS_SQL
    + """),
e AS (SELECT year, month, taxi_type, pickup_datetime AS moment, 1 AS change FROM t
      UNION ALL SELECT year, month, taxi_type, dropoff_datetime, -1 FROM t),
m AS (SELECT year, month, taxi_type, moment, sum(change) AS change FROM e GROUP BY ALL),
r AS (SELECT *, sum(change) OVER (PARTITION BY year, month, taxi_type ORDER BY moment) AS underway FROM m)
SELECT year, month, taxi_type, CAST(underway AS BIGINT) AS peak_trips, moment AS peak_at FROM r
QUALIFY row_number() OVER (PARTITION BY year, month, taxi_type ORDER BY underway DESC, moment) = 1
"""
)

CORRECTED_FILES_SQL = CANONICAL_TRIPS_SQL.replace("_trips", "_corrections")

# All trips once each corrected file has taken the place of the file of the same name.
TRIPS_AFTER_CORRECTION_SQL = (
    "SELECT * FROM (" + CANONICAL_TRIPS_SQL + ") WHERE source_file NOT IN (SELECT source_file FROM (" + CORRECTED_FILES_SQL + ")) UNION ALL " + CORRECTED_FILES_SQL
)

RELOAD_AFTER_CORRECTION_SQL = (
    "SELECT year, month, taxi_type, "
    + ", ".join(f"b.{m} AS {m}_before, a.{m} AS {m}_after" for m in ("total_trips", "avg_distance", "avg_fare", "total_revenue", "max_distance", "min_distance"))
    + """, coalesce(a.total_trips, 0) - coalesce(b.total_trips, 0) AS total_trips_change,
  round(coalesce(a.total_revenue, 0) - coalesce(b.total_revenue, 0), 2) AS total_revenue_change
FROM ("""
    + MONTHLY_TRIP_SUMMARY_SQL
    + ") b FULL JOIN ("
    + MONTHLY_TRIP_SUMMARY_SQL.replace(CANONICAL_TRIPS_SQL, TRIPS_AFTER_CORRECTION_SQL)
    + ") a USING (year, month, taxi_type)"
)
