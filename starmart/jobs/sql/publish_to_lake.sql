SELECT regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})', 1) AS source_month, count(*) AS rows
FROM trip_records GROUP BY source_month
