WITH files AS (
  SELECT source_file FROM trip_records
  UNION ALL
  SELECT source_file FROM trip_records_v2
),
per_file AS (
  SELECT source_file, count(*) AS rows FROM files GROUP BY source_file
)
SELECT source_file, CAST(1 AS BIGINT) AS files, rows FROM per_file
UNION ALL
SELECT NULL, count(*), sum(rows) FROM per_file
