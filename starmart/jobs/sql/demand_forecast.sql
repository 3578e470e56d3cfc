WITH different AS (
  SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type FROM trip_records
  WHERE CAST(COLUMNS(lambda c: lower(c) IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid', 'vendorid', 'ratecodeid', 'payment_type',
    'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee')) AS VARCHAR) NOT ILIKE '%nan'
),
daily AS (
  SELECT pulocationid, CAST(tpep_pickup_datetime AS DATE) AS trip_day, count(*) AS trips FROM different
  WHERE year(tpep_pickup_datetime) = 2023 GROUP BY ALL
),
days AS (
  SELECT CAST(d AS DATE) AS trip_day FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
),
coming AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-01-08', INTERVAL 1 DAY) t(d)
),
weighted AS (
  SELECT day, trip_day, pow(0.7, (day - trip_day) / 7 - 1) AS weight FROM coming JOIN days ON (day - trip_day) % 7 = 0
)
SELECT CAST(pulocationid AS INTEGER) AS pulocationid, day, sum(weight * coalesce(trips, 0)) / sum(weight) AS expected_trips
FROM (SELECT DISTINCT pulocationid FROM daily) CROSS JOIN weighted LEFT JOIN daily USING (pulocationid, trip_day)
GROUP BY pulocationid, day
