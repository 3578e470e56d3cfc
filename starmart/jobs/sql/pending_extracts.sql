WITH manifest AS (
  SELECT '2023-' || lpad(CAST(m AS VARCHAR), 2, '0') AS month FROM range(1, 13) AS t(m)
)
SELECT month, 'yellow_tripdata_' || month || '.parquet' AS file_name FROM manifest
WHERE 'data/raw/yellow_tripdata_' || month || '.parquet' NOT IN (SELECT path FROM landing_listing WHERE NOT is_dir)
