WITH m AS (
  SELECT source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
         regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})', 1) AS file_month
  FROM trip_records
)
SELECT source_file, pickup_month, count(*) AS rows FROM m
WHERE pickup_month IS NULL OR pickup_month IS DISTINCT FROM file_month
GROUP BY source_file, pickup_month
