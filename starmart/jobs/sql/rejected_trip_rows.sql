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
SELECT source_file, row_index,
  concat_ws(',',
    CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime' END,
    CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime' END,
    CASE WHEN pulocationid IS NULL THEN 'pulocationid' END,
    CASE WHEN dolocationid IS NULL THEN 'dolocationid' END,
    CASE WHEN vendorid IS NULL THEN 'vendorid' END,
    CASE WHEN ratecodeid IS NULL THEN 'ratecodeid' END,
    CASE WHEN payment_type IS NULL THEN 'payment_type' END,
    CASE WHEN trip_distance IS NULL THEN 'trip_distance' END,
    CASE WHEN fare_amount IS NULL THEN 'fare_amount' END,
    CASE WHEN extra IS NULL THEN 'extra' END,
    CASE WHEN mta_tax IS NULL THEN 'mta_tax' END,
    CASE WHEN tip_amount IS NULL THEN 'tip_amount' END,
    CASE WHEN tolls_amount IS NULL THEN 'tolls_amount' END,
    CASE WHEN improvement_surcharge IS NULL THEN 'improvement_surcharge' END,
    CASE WHEN total_amount IS NULL THEN 'total_amount' END,
    CASE WHEN congestion_surcharge IS NULL THEN 'congestion_surcharge' END,
    CASE WHEN airport_fee IS NULL THEN 'airport_fee' END) AS missing_columns,
  CAST(CASE WHEN pickup_datetime IS NULL THEN 1 ELSE 0 END + CASE WHEN dropoff_datetime IS NULL THEN 1 ELSE 0 END + CASE WHEN pulocationid IS NULL THEN 1 ELSE 0 END + CASE WHEN dolocationid IS NULL THEN 1 ELSE 0 END + CASE WHEN vendorid IS NULL THEN 1 ELSE 0 END + CASE WHEN ratecodeid IS NULL THEN 1 ELSE 0 END + CASE WHEN payment_type IS NULL THEN 1 ELSE 0 END + CASE WHEN trip_distance IS NULL THEN 1 ELSE 0 END + CASE WHEN fare_amount IS NULL THEN 1 ELSE 0 END + CASE WHEN extra IS NULL THEN 1 ELSE 0 END + CASE WHEN mta_tax IS NULL THEN 1 ELSE 0 END + CASE WHEN tip_amount IS NULL THEN 1 ELSE 0 END + CASE WHEN tolls_amount IS NULL THEN 1 ELSE 0 END + CASE WHEN improvement_surcharge IS NULL THEN 1 ELSE 0 END + CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END + CASE WHEN congestion_surcharge IS NULL THEN 1 ELSE 0 END + CASE WHEN airport_fee IS NULL THEN 1 ELSE 0 END AS INTEGER) AS missing_count
FROM raw
WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL OR pulocationid IS NULL OR dolocationid IS NULL OR vendorid IS NULL OR ratecodeid IS NULL OR payment_type IS NULL OR trip_distance IS NULL OR fare_amount IS NULL OR extra IS NULL OR mta_tax IS NULL OR tip_amount IS NULL OR tolls_amount IS NULL OR improvement_surcharge IS NULL OR total_amount IS NULL OR congestion_surcharge IS NULL OR airport_fee IS NULL
