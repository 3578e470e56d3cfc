WITH raw AS (
  -- mart names, NaN stored as NULL
  SELECT tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime,
         pulocationid,
         dolocationid,
         vendorid,
         CASE WHEN isnan(ratecodeid) OR CAST(ratecodeid AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ratecodeid END AS ratecodeid,
         payment_type,
         CASE WHEN isnan(trip_distance) OR CAST(trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trip_distance END AS trip_distance,
         CASE WHEN isnan(fare_amount) OR CAST(fare_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(extra) OR CAST(extra AS VARCHAR) ILIKE '%nan' THEN NULL ELSE extra END AS extra,
         CASE WHEN isnan(mta_tax) OR CAST(mta_tax AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mta_tax END AS mta_tax,
         CASE WHEN isnan(tip_amount) OR CAST(tip_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tip_amount END AS tip_amount,
         CASE WHEN isnan(tolls_amount) OR CAST(tolls_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tolls_amount END AS tolls_amount,
         CASE WHEN isnan(improvement_surcharge) OR CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
         CASE WHEN isnan(total_amount) OR CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE total_amount END AS total_amount,
         CASE WHEN isnan(congestion_surcharge) OR CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
         CASE WHEN isnan(airport_fee) OR CAST(airport_fee AS VARCHAR) ILIKE '%nan' THEN NULL ELSE airport_fee END AS airport_fee,
         source_file,
         row_index
  FROM trip_records
)
SELECT source_file, row_index, CAST(vendorid AS INTEGER) AS vendorid, CAST(ratecodeid AS INTEGER) AS ratecodeid, CAST(pulocationid AS INTEGER) AS pulocationid, CAST(dolocationid AS INTEGER) AS dolocationid, CAST(payment_type AS INTEGER) AS payment_type
FROM raw
