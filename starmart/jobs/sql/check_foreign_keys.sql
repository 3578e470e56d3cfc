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
),
dim_time AS (
  SELECT DISTINCT pickup_datetime, dropoff_datetime FROM raw WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
),
dim_location AS (
  SELECT DISTINCT CAST(pulocationid AS INTEGER) AS pulocationid, CAST(dolocationid AS INTEGER) AS dolocationid FROM raw WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
dim_vendor AS (
  SELECT DISTINCT CAST(vendorid AS INTEGER) AS vendorid FROM raw WHERE vendorid IS NOT NULL
),
dim_rate AS (
  SELECT DISTINCT CAST(ratecodeid AS INTEGER) AS ratecodeid FROM raw WHERE ratecodeid IS NOT NULL
),
dim_payment AS (
  SELECT DISTINCT CAST(payment_type AS INTEGER) AS payment_type FROM raw WHERE payment_type IS NOT NULL
)
SELECT 'time' AS constraint_name, f.pickup_datetime, f.dropoff_datetime, f.pulocationid, f.dolocationid, f.vendorid, f.ratecodeid, f.payment_type
FROM stored_fact AS f WHERE NOT EXISTS (SELECT 1 FROM dim_time AS d WHERE d.pickup_datetime = f.pickup_datetime AND d.dropoff_datetime = f.dropoff_datetime)
UNION ALL
SELECT 'location' AS constraint_name, f.pickup_datetime, f.dropoff_datetime, f.pulocationid, f.dolocationid, f.vendorid, f.ratecodeid, f.payment_type
FROM stored_fact AS f WHERE NOT EXISTS (SELECT 1 FROM dim_location AS d WHERE d.pulocationid = f.pulocationid AND d.dolocationid = f.dolocationid)
UNION ALL
SELECT 'vendor' AS constraint_name, f.pickup_datetime, f.dropoff_datetime, f.pulocationid, f.dolocationid, f.vendorid, f.ratecodeid, f.payment_type
FROM stored_fact AS f WHERE NOT EXISTS (SELECT 1 FROM dim_vendor AS d WHERE d.vendorid = f.vendorid)
UNION ALL
SELECT 'rate' AS constraint_name, f.pickup_datetime, f.dropoff_datetime, f.pulocationid, f.dolocationid, f.vendorid, f.ratecodeid, f.payment_type
FROM stored_fact AS f WHERE NOT EXISTS (SELECT 1 FROM dim_rate AS d WHERE d.ratecodeid = f.ratecodeid)
UNION ALL
SELECT 'payment' AS constraint_name, f.pickup_datetime, f.dropoff_datetime, f.pulocationid, f.dolocationid, f.vendorid, f.ratecodeid, f.payment_type
FROM stored_fact AS f WHERE NOT EXISTS (SELECT 1 FROM dim_payment AS d WHERE d.payment_type = f.payment_type)
