"""Reference SQL (DuckDB dialect) for the serving jobs, used as an independent check.

Views are named after the tables: ``metric_requests``, ``store_objects``,
``trip_summaries`` and ``trip_messages``.
"""

# Requests with their derived file name, store keys and existence flags.
REQUEST_AVAILABILITY_BASE_SQL = """
WITH k AS (
  SELECT *,
    CASE WHEN year IS NULL OR month IS NULL OR taxi_type IS NULL THEN NULL
         ELSE taxi_type || '_tripdata_' || CAST(year AS VARCHAR) || '-' || printf('%02d', month) || '.parquet'
    END AS file_name,
    CASE WHEN year IS NULL OR month IS NULL OR taxi_type IS NULL THEN NULL
         ELSE 'output/taxis/year=' || CAST(year AS VARCHAR) || '/month=' || CAST(month AS VARCHAR)
              || '/taxi_type=' || taxi_type || '/'
    END AS output_prefix
  FROM metric_requests
)
SELECT k.*, 'archive/taxis/' || file_name AS archive_key, 'raw/taxis/' || file_name AS raw_key,
  EXISTS (SELECT 1 FROM store_objects s WHERE s.path = 'archive/taxis/' || k.file_name) AS archive_exists,
  EXISTS (SELECT 1 FROM store_objects s WHERE starts_with(s.path, k.output_prefix)) AS output_exists
FROM k
"""

# The preferred stored summary row per key.
BEST_SUMMARY_SQL = """
SELECT year, month, taxi_type, total_trips, avg_distance, avg_fare, total_revenue, max_distance, min_distance
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, month, taxi_type
    ORDER BY total_trips DESC NULLS LAST, avg_distance DESC NULLS LAST, avg_fare DESC NULLS LAST,
             total_revenue DESC NULLS LAST, max_distance DESC NULLS LAST, min_distance DESC NULLS LAST) AS rn
  FROM trip_summaries)
WHERE rn = 1
"""

# Requests with status and the served metrics (null unless ready with a stored row).
REQUEST_ANSWERS_SQL = (
    """
WITH a AS ("""
    + REQUEST_AVAILABILITY_BASE_SQL
    + """), b AS ("""
    + BEST_SUMMARY_SQL
    + """)
SELECT a.request_id, a.year, a.month, a.taxi_type,
  CASE WHEN a.output_exists THEN 'ready' WHEN a.archive_exists THEN 'processing_triggered'
       ELSE 'not_found' END AS status,
  a.archive_exists, a.output_exists,
  b.total_trips, b.avg_distance, b.avg_fare, b.total_revenue, b.max_distance, b.min_distance,
  a.output_exists AND b.total_trips IS NOT NULL AS has_metrics
FROM a LEFT JOIN b
  ON a.output_exists AND a.year = b.year AND a.month = b.month AND a.taxi_type = b.taxi_type
"""
)

# Every request answered: keys, status, flags and served metrics.
REQUEST_ANSWERING_SQL = (
    "SELECT request_id, year, month, taxi_type, status, archive_exists, output_exists, total_trips,"
    " avg_distance, avg_fare, total_revenue, max_distance, min_distance FROM ("
    + REQUEST_ANSWERS_SQL
    + ")"
)

# The monthly file name of each request.
ARCHIVE_FILE_NAME_SQL = (
    "SELECT request_id, file_name FROM (" + REQUEST_AVAILABILITY_BASE_SQL + ")"
)

# Each request's three store keys.
STORAGE_KEYS_SQL = (
    "SELECT request_id, archive_key, raw_key, output_prefix FROM (" + REQUEST_AVAILABILITY_BASE_SQL + ")"
)

# Each request's availability record.
REQUEST_AVAILABILITY_SQL = (
    "SELECT request_id, year, month, taxi_type, file_name, archive_key, raw_key, output_prefix,"
    " archive_exists, output_exists FROM (" + REQUEST_AVAILABILITY_BASE_SQL + ")"
)

# Each request's availability record as compact JSON with null fields kept.
DETAILS_JSON_SQL = (
    "SELECT request_id, CAST(to_json(struct_pack(year := year, month := month, taxi_type := taxi_type,"
    " file_name := file_name, archive_key := archive_key, raw_key := raw_key, output_prefix := output_prefix,"
    " archive_exists := archive_exists, output_exists := output_exists)) AS VARCHAR) AS details FROM ("
    + REQUEST_AVAILABILITY_BASE_SQL
    + ")"
)

# Each request's status and metric record.
REQUEST_STATUS_RESOLVE_SQL = (
    "SELECT request_id, status, CASE WHEN has_metrics THEN struct_pack(year := year, month := month,"
    " taxi_type := taxi_type, total_trips := total_trips, avg_distance := avg_distance, avg_fare := avg_fare,"
    " total_revenue := total_revenue, max_distance := max_distance, min_distance := min_distance) END"
    " AS metrics FROM ("
    + REQUEST_ANSWERS_SQL
    + ")"
)

# Each archived file without output, once.
BACKFILL_PLAN_SQL = (
    "SELECT DISTINCT file_name, archive_key AS source, raw_key AS destination FROM ("
    + REQUEST_AVAILABILITY_BASE_SQL
    + ") WHERE file_name IS NOT NULL AND archive_exists AND NOT output_exists"
)

# Demand per requested key.
REQUEST_DEMAND_SQL = """
SELECT year, month, taxi_type, count(*) AS requests, count(DISTINCT requested_by) AS requesters,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM metric_requests GROUP BY year, month, taxi_type
"""

_KPI_TEXTS = """
  CASE WHEN total_trips IS NULL THEN 'N/A' ELSE format('{:,}', total_trips) END AS total_trips_text,
  CASE WHEN avg_distance IS NULL THEN 'N/A' ELSE printf('%.2f', avg_distance) END AS avg_distance_text,
  CASE WHEN avg_fare IS NULL THEN 'N/A' ELSE printf('%.2f', avg_fare) END AS avg_fare_text,
  CASE WHEN total_revenue IS NULL THEN 'N/A' ELSE printf('%.2f', total_revenue) END AS total_revenue_text,
  CASE WHEN max_distance IS NULL THEN 'N/A' ELSE printf('%.2f', max_distance) END AS max_distance_text,
  CASE WHEN min_distance IS NULL THEN 'N/A' ELSE printf('%.2f', min_distance) END AS min_distance_text
"""

# Formatted KPI values of ready requests with metrics.
KPI_DASHBOARD_FEED_SQL = (
    "SELECT request_id, " + _KPI_TEXTS + " FROM (" + REQUEST_ANSWERS_SQL + ") WHERE has_metrics"
)

# Formatted KPI values of every stored summary row.
KPI_FORMATTING_SQL = "SELECT year, month, taxi_type, " + _KPI_TEXTS + " FROM trip_summaries"

# Stored summary rows of requested keys.
SUMMARY_PARTITION_READ_SQL = """
SELECT s.* FROM trip_summaries s
WHERE EXISTS (SELECT 1 FROM metric_requests r
              WHERE r.year = s.year AND r.month = s.month AND r.taxi_type = s.taxi_type)
"""

# Keys with more than one stored row.
STORED_SUMMARY_CONFLICTS_SQL = """
SELECT year, month, taxi_type, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       min(total_trips) AS min_total_trips, max(total_trips) AS max_total_trips
FROM (SELECT *, count(*) AS n FROM trip_summaries GROUP BY ALL)
GROUP BY year, month, taxi_type HAVING sum(n) >= 2
"""

# Output partitions without a summary row.
OUTPUT_WITHOUT_METRICS_SQL = """
WITH p AS (
  SELECT TRY_CAST(regexp_extract(path, '^output/taxis/year=([0-9]+)/month=([0-9]+)/taxi_type=([^/]*)/.+$', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(path, '^output/taxis/year=([0-9]+)/month=([0-9]+)/taxi_type=([^/]*)/.+$', 2) AS INTEGER) AS month,
         regexp_extract(path, '^output/taxis/year=([0-9]+)/month=([0-9]+)/taxi_type=([^/]*)/.+$', 3) AS taxi_type
  FROM store_objects
  WHERE regexp_matches(path, '^output/taxis/year=([0-9]+)/month=([0-9]+)/taxi_type=([^/]*)/.+$')
)
SELECT year, month, taxi_type, count(*) AS objects FROM p
WHERE NOT EXISTS (SELECT 1 FROM trip_summaries s
                  WHERE s.year = p.year AND s.month = p.month AND s.taxi_type = p.taxi_type)
GROUP BY year, month, taxi_type
"""

# Up to ten stored rows per key, best first.
SUMMARY_PREVIEW_SQL = """
SELECT year, month, taxi_type, preview_rank, total_trips, avg_distance, avg_fare, total_revenue,
       max_distance, min_distance
FROM (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY year, month, taxi_type
    ORDER BY total_trips DESC NULLS LAST, avg_distance DESC NULLS LAST, avg_fare DESC NULLS LAST,
             total_revenue DESC NULLS LAST, max_distance DESC NULLS LAST, min_distance DESC NULLS LAST)
    AS INTEGER) AS preview_rank
  FROM trip_summaries)
WHERE preview_rank <= 10
"""

# One stored row per key.
ONE_SUMMARY_PER_PERIOD_SQL = BEST_SUMMARY_SQL

# Four chartable metric rows per key.
METRICS_LONG_FORM_SQL = (
    """
WITH b AS ("""
    + BEST_SUMMARY_SQL
    + """)
SELECT year, month, taxi_type, 'total_trips' AS metric, COALESCE(CAST(total_trips AS DOUBLE), 0.0) AS value FROM b
UNION ALL SELECT year, month, taxi_type, 'avg_distance', COALESCE(avg_distance, 0.0) FROM b
UNION ALL SELECT year, month, taxi_type, 'avg_fare', COALESCE(avg_fare, 0.0) FROM b
UNION ALL SELECT year, month, taxi_type, 'total_revenue', COALESCE(total_revenue, 0.0) FROM b
"""
)

# Every stored row as one record.
METRIC_RECORD_PROJECT_SQL = """
SELECT struct_pack(year := year, month := month, taxi_type := taxi_type, total_trips := total_trips,
                   avg_distance := avg_distance, avg_fare := avg_fare, total_revenue := total_revenue,
                   max_distance := max_distance, min_distance := min_distance) AS record
FROM trip_summaries
"""

# Files of the store with layer and base name.
STORE_LISTING_SQL = """
SELECT path, split_part(path, '/', 1) AS layer, regexp_extract(path, '[^/]*$') AS file_name, size, modified_at
FROM store_objects WHERE NOT suffix(path, '/')
"""

# Queue objects that are messages.
QUEUE_MESSAGE_READ_SQL = """
SELECT message_key, body, arrived_at FROM trip_messages
WHERE suffix(message_key, '.json') AND length(body) > 0
"""

# Messages delivered by the discovery stream: key and body.
MESSAGE_STREAM_DISCOVERY_SQL = """
SELECT message_key, body FROM trip_messages WHERE suffix(message_key, '.json') AND length(body) > 0
"""

# Status of every request.
REQUEST_STREAM_ANSWERING_SQL = "SELECT request_id, status FROM (" + REQUEST_ANSWERS_SQL + ")"

# Keys of each layer by month and taxi type, from one statement for each kind of key.
LAYER_COVERAGE_SQL = """
WITH files AS (
  SELECT split_part(path, '/', 1) AS layer, split_part(path, '/', 3) AS name FROM store_objects
  WHERE path LIKE '%.parquet' AND (path LIKE 'archive/taxis/%' OR path LIKE 'raw/taxis/%') AND path NOT LIKE '%/%/%/%'
),
found AS (
  SELECT layer, TRY_CAST(regexp_extract(name, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS year,
    TRY_CAST(regexp_extract(name, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS month,
    CASE WHEN lower(name) LIKE '%yellow%' THEN 'yellow' WHEN lower(name) LIKE '%green%' THEN 'green' ELSE 'unknown' END AS taxi_type
  FROM files
  UNION ALL
  SELECT 'processed', TRY_CAST(split_part(split_part(path, '/', 4), '=', 2) AS INTEGER),
    TRY_CAST(split_part(split_part(path, '/', 5), '=', 2) AS INTEGER), substr(split_part(path, '/', 3), 11)
  FROM store_objects WHERE path LIKE 'processed/taxis/taxi_type=%/year=%/month=%/_%'
  UNION ALL
  SELECT 'output', TRY_CAST(split_part(split_part(path, '/', 3), '=', 2) AS INTEGER),
    TRY_CAST(split_part(split_part(path, '/', 4), '=', 2) AS INTEGER), substr(split_part(path, '/', 5), 11)
  FROM store_objects WHERE path LIKE 'output/taxis/year=%/month=%/taxi_type=%/_%'
)
SELECT year, month, taxi_type, count(*) FILTER (layer = 'archive') AS archive_files, count(*) FILTER (layer = 'raw') AS raw_files,
  count(*) FILTER (layer = 'processed') AS processed_objects, count(*) FILTER (layer = 'output') AS output_objects
FROM found WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, taxi_type
"""
