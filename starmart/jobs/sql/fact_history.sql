WITH raw AS (
  SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM trip_records_v2
),
complete AS (
  SELECT DISTINCT ON (source_file, row_index) tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         CAST(pulocationid AS INTEGER) AS pulocationid, CAST(dolocationid AS INTEGER) AS dolocationid, CAST(vendorid AS INTEGER) AS vendorid, CAST(ratecodeid AS INTEGER) AS ratecodeid, CAST(payment_type AS INTEGER) AS payment_type,
         CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,3)) AS trip_distance,
         CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(38,3)) AS fare_amount,
         CAST(CAST(extra AS VARCHAR) AS DECIMAL(38,3)) AS extra,
         CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(38,3)) AS mta_tax,
         CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(38,3)) AS tip_amount,
         CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(38,3)) AS tolls_amount,
         CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(38,3)) AS improvement_surcharge,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,3)) AS total_amount,
         CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(38,3)) AS congestion_surcharge,
         CAST(CAST(airport_fee AS VARCHAR) AS DECIMAL(38,3)) AS airport_fee,
         source_file, row_index
  FROM raw
  WHERE CAST(COLUMNS(lambda c: lower(c) IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid', 'vendorid', 'ratecodeid', 'payment_type',
    'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee')) AS VARCHAR) NOT ILIKE '%nan'
),
compared AS (
  SELECT *, (trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee) AS stated,
         lag(stated) OVER (PARTITION BY pickup_datetime, dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type ORDER BY source_file, row_index) AS before
  FROM complete
)
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type, CAST(row_number() OVER later AS INTEGER) AS version,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       source_file AS valid_from_file, row_index AS valid_from_row, lead(source_file) OVER later AS valid_to_file, lead(row_index) OVER later AS valid_to_row
FROM compared WHERE before IS NULL OR before <> stated
WINDOW later AS (PARTITION BY pickup_datetime, dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type ORDER BY source_file, row_index)
