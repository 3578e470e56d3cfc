WITH m AS (
  SELECT source_file,
         year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) AS pickup_index,
         CAST(regexp_extract(source_file, 'yellow_tripdata_(\d{4})-(\d{2})', 1) AS INTEGER) * 12
           + CAST(regexp_extract(source_file, 'yellow_tripdata_(\d{4})-(\d{2})', 2) AS INTEGER) AS file_index
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL
    AND regexp_matches(source_file, 'yellow_tripdata_\d{4}-\d{2}')
)
SELECT source_file, CAST(pickup_index - file_index AS INTEGER) AS month_gap, count(*) AS rows
FROM m
GROUP BY source_file, month_gap
