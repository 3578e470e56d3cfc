WITH raw AS (
  SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM trip_records_v2
),
identified AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, row_index) AS copy FROM raw
),
-- NULL and NaN both fail the test
complete AS (
  SELECT source_file, row_index, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type FROM identified
  WHERE copy = 1 AND CAST(COLUMNS(lambda c: lower(c) IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid', 'vendorid', 'ratecodeid', 'payment_type',
    'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee')) AS VARCHAR) NOT ILIKE '%nan'
),
arrived AS (
  SELECT *, row_number() OVER (PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type ORDER BY source_file, row_index) AS arrival FROM complete
),
matched AS (
  SELECT a.source_file, arrival, EXISTS (
    SELECT 1 FROM stored_fact s
    WHERE s.pickup_datetime = a.tpep_pickup_datetime AND s.dropoff_datetime = a.tpep_dropoff_datetime AND s.pulocationid = a.pulocationid
      AND s.dolocationid = a.dolocationid AND s.vendorid = a.vendorid AND s.ratecodeid = a.ratecodeid AND s.payment_type = a.payment_type
  ) AS stored
  FROM arrived a
),
totals AS (
  SELECT source_file, count(*) AS rows_read, count(*) FILTER (copy > 1) AS copies FROM identified GROUP BY source_file
),
outcomes AS (
  SELECT source_file, count(*) AS complete, count(*) FILTER (arrival > 1) AS repeated_keys,
         count(*) FILTER (arrival = 1 AND stored) AS already_stored, count(*) FILTER (arrival = 1 AND NOT stored) AS new_facts
  FROM matched GROUP BY source_file
)
SELECT source_file, rows_read, copies, rows_read - copies - coalesce(complete, 0) AS incomplete,
       coalesce(repeated_keys, 0) AS repeated_keys, coalesce(already_stored, 0) AS already_stored, coalesce(new_facts, 0) AS new_facts
FROM totals LEFT JOIN outcomes USING (source_file)
